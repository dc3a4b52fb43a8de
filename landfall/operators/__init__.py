"""Generic DataFrame operators. Only the ``queries`` module is specific to arrival records.

Every operator handles data skew: hot keys are either aggregated before the shuffle or split across many tasks. A
broadcast is forced only for tables of bounded size; otherwise Spark decides after checking the size.
"""
