"""Structured Streaming jobs: checkpointed progress and state, exactly-once batch sinks."""
