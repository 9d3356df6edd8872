"""Structured Streaming versions of the form ingestion."""
