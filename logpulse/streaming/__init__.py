"""Structured Streaming jobs: sources, word counts, exactly-once counters, the access cleaner, filters."""
