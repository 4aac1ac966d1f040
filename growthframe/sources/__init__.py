"""Data sources: the feed's Parquet tables and a landing folder of raw CSV files."""
