"""Structured Streaming jobs over the fare message feed."""
