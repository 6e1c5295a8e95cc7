"""I/O for Parquet tables, CSV files, databases and shared storage."""
