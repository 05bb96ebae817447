"""Column expressions for parsing, normalising and formatting scalar values."""
