"""Structured Streaming jobs over landing raw files."""
