"""Structured Streaming jobs over landed closure files."""
