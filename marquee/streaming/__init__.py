"""Structured Streaming ingest of daily deliveries."""
