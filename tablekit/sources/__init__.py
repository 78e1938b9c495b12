"""Readers and writers: Parquet, CSV folders, delivered CSV files and workbooks."""
