"""Structured Streaming versions of ingestion, validation and the daily revenue mart."""
