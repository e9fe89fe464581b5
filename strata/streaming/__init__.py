"""Structured Streaming ingest of broker messages."""
