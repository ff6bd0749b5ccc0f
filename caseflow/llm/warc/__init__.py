"""Spark data source and sink for web archives (WARC, ISO 28500), with helpers for archiving pages."""
