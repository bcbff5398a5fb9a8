"""Structured Streaming jobs over delivered playlist files."""
