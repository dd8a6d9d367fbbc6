"""Readers for input tables, landed Parquet files and CSV files."""
