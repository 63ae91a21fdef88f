"""Structured Streaming jobs over the insert-batch feed."""
