"""Structured Streaming jobs over the input log."""
