"""Continuous loads built on Structured Streaming."""
