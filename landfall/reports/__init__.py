"""Analytical reports on the star schema: origins, ports, cities and stays.

Each report takes its input tables as DataFrames, so it can run on published tables (``Lake.read``) or
directly on the raw inputs (``Star``). Arrivals are aggregated before any join or window.
"""
