"""Retail sales analytics on Spark: from POS exports to a cleaned fact table, summaries and reports."""

__version__ = "0.1.0"
