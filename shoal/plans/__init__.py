"""Pipelines: cleaning each source, publishing the release tables, and the reports and audits
built on them. Job functions take ``(spark, source_dir)`` and return a DataFrame."""
