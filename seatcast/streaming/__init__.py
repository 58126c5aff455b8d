"""Structured Streaming jobs: request scoring and roster compaction."""
