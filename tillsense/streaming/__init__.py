"""Structured Streaming jobs over broker messages: bronze ingest, silver merge, running aggregates."""
