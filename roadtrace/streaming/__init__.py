"""Structured Streaming jobs: queue ingest, spool drain, live views and stateful track operators."""
