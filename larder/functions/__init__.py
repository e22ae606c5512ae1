"""Column expressions for timestamps, surrogate keys and JSON values."""
