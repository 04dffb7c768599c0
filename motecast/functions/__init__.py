"""Column expressions. All are native Spark functions, and none depends on the session time zone."""
