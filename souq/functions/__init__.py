"""Column expressions: the shop's business rules written as Spark built-ins."""
