"""Column expressions based on Spark built-in functions, usable in both batch and streaming."""
