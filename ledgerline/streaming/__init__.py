"""Structured Streaming ingest, running reports and request answers."""
