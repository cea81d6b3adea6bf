"""Structured Streaming jobs: running counts, current tables, audits and file ingest."""
