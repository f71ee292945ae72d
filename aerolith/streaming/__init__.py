"""Structured Streaming jobs: first-seen deduplication with restartable state,
streaming bronze landing and incremental silver merges."""
