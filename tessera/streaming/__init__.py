"""Structured Streaming versions of the counting and labelling jobs."""
