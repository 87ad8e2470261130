"""Column expressions implemented entirely with built-in Spark functions."""
