"""Structured Streaming jobs: continuous delivery ingest, delivery status and store-day totals."""
