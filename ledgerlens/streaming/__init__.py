"""Structured Streaming variants: continuous ingest and running counts that
survive stops and restarts through their checkpoints."""
