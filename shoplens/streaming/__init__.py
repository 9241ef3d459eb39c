"""Structured Streaming jobs with checkpointed progress and idempotent, restartable sinks."""
