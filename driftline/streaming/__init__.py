"""Structured Streaming forms of the jobs: file or Kafka sources, event-time
watermarks, keyed state, checkpoints and idempotent sinks."""
