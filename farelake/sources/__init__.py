"""Readers for landed Parquet and CSV files, and the landing folder itself."""
