"""Batch jobs of the brewery directory: staging, star schema, questions, audits, ingest and publishing."""
