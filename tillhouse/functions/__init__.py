"""Column expressions for shop data, implemented using only built-in Spark functions."""
