"""Structured Streaming ingestion and incrementally maintained views."""
