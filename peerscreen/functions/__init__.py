"""Column expressions for text, numbers, dates, CSV and JSON, using only Spark's built-in functions."""
