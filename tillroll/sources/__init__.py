"""Readers and writers for CSV files, the Parquet lake, JDBC databases and shared scratch space."""
