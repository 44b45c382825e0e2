"""Structured Streaming jobs over arriving trip records and landed files."""
