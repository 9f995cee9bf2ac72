"""Column expressions for money, dates, numbers and text, using built-in Spark functions."""
