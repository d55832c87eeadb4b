"""Structured Streaming jobs: event ingest, order sync and running counts."""
