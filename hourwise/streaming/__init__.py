"""Structured Streaming jobs: file ingest, alerts and a freshness monitor."""
