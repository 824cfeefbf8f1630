"""Column expressions for cleaning raw strings, using only built-in Spark functions."""
