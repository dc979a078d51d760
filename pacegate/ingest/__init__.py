"""Ingestion and data quality checks for camera exports, messages and historical violations."""
