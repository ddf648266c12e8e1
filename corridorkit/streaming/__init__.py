"""Structured Streaming jobs: pixel ingest, stage status board, per-scene corridor features."""
