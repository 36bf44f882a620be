"""Data quality and referential integrity checks for the source data."""
