"""Structured Streaming jobs over the raw commit topic."""
