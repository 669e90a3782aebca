"""Structured Streaming jobs over landed pages as they arrive."""
