"""Structured Streaming jobs over a feed of collector lines."""
