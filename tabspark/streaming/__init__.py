"""Incremental jobs that process Parquet files from a landing directory."""
