"""Structured Streaming jobs that consume live topics or replay an archive."""
