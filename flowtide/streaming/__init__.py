"""Structured Streaming ingestion and incrementally maintained report inputs."""
