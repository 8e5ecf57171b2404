"""Structured Streaming jobs: the batch transforms run incrementally with checkpointed state."""
