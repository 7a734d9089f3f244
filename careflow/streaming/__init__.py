"""Structured Streaming jobs: raw-table ingest from landing folders and scoring."""
