"""Models trained on the fact table: predictions, forecasts, clusters and anomaly scores.

Features are low-cardinality categoricals, so facts are pre-aggregated into counts per feature combination. Iterative
training runs on those weighted combinations, whose number does not grow with the fact table. The facts are scanned
only twice: once to aggregate and once to score.
"""
