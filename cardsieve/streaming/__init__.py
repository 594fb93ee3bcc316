"""Structured Streaming jobs: feed ingest and continuous cleaning, alerts, instrument watch and scoring."""
