"""Estimates from bounded-size summaries: distinct counts, percentiles and heavy hitters."""
