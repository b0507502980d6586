"""Structured Streaming versions of the bronze ingest and of the gold totals."""
