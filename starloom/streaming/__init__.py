"""Structured Streaming versions of the listening-log jobs."""
