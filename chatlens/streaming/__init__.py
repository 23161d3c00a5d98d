"""Structured Streaming jobs: chat source, live rollups, replay, running totals, ingest."""
