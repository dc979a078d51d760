"""Violation and traffic analytics for enforcement planning."""
