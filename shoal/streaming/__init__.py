"""Incremental variants of the pipelines on Structured Streaming."""
