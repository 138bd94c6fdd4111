"""Structured Streaming jobs over landing streams, with keyed, checkpointed state."""
