"""Structured Streaming versions of the click-stream jobs."""
