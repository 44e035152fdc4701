"""Input readers and Parquet output tables."""
