"""Structured Streaming versions of the ledger, biography and file-ingest jobs."""
