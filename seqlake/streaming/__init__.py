"""Structured Streaming versions of the intake jobs."""
