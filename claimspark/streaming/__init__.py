"""Structured Streaming versions of the nightly jobs."""
