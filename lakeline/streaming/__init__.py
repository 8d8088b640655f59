"""Structured Streaming jobs: topic ingestion and continuous scoring."""
