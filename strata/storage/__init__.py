"""Persist results between runs as Parquet directories that are staged, then published."""
