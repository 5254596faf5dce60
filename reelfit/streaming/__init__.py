"""Structured Streaming tables that are updated incrementally as ratings arrive."""
