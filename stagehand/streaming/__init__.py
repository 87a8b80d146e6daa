"""Structured Streaming jobs over the captured feed and landing folders."""
