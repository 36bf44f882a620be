"""Sales reports for restaurants and their products."""
