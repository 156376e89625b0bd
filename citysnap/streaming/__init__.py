"""Structured Streaming jobs: continuous ingest and the windowed hourly compaction."""
