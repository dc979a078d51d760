"""Violation detection on passages, shared by batch jobs and watermarked streams."""
