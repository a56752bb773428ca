"""Structured Streaming jobs: lake ingest, live points and running aggregates."""
