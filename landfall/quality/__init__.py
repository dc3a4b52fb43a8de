"""Data quality checks for the raw records, the fact table and the star schema's referential integrity."""
