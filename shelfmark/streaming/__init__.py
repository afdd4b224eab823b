"""Structured Streaming jobs over the rating change log."""
