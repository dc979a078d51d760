"""Parquet tables and shared working folders on any file system that Spark supports."""
