"""Core layer: parse staged JSON into five dimensions and the sales fact table."""
