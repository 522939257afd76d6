"""Structured Streaming jobs: stateless word steps, windowed and running counts,
per-batch filters and archives, deduplication and the replay-safe order total."""
