"""The star schema: the arrivals fact table and its airport, city and traveller dimensions."""

from landfall.star.model import Star

__all__ = ["Star"]
