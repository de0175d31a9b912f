"""Structured Streaming jobs: exactly-once ingest with a daily window, and scoring."""
