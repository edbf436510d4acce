"""Structured Streaming jobs over feed and update-extract folders."""
