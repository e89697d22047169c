"""Column expressions built only from Spark's built-in functions, with no Python UDFs."""
