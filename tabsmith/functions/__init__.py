"""Column expressions; all are built-in Spark functions, none are Python UDFs."""
