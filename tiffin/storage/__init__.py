"""Storage for warehouse tables, watermarks and intermediate results."""
