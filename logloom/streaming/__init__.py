"""Structured Streaming jobs: file sources, watermarks, stateful operators
and idempotent per-batch sinks that survive restarts from a checkpoint."""
