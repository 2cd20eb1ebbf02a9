"""Structured Streaming versions of the ingest and staging jobs."""
