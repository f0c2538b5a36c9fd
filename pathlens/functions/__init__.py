"""Column expressions shared by the analyses; all are Spark built-ins."""
