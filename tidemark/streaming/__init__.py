"""Structured Streaming forms of ingest and of the running views over accepted reports."""
