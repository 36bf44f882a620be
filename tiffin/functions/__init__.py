"""Column expressions for JSON fields, timezone-naive timestamps and monetary amounts."""
