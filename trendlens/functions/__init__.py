"""Column expressions for snapshot fields, using only built-in Spark functions."""
