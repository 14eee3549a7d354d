"""Structured Streaming jobs. Each is checkpointed, so a restart neither loses nor duplicates data."""
