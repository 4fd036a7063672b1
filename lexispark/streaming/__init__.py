"""Structured Streaming versions of the counting analyses."""
