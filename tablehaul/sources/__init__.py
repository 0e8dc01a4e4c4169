"""Data sources: Parquet warehouses, SQL databases and delimited files."""
