"""Structured Streaming jobs: notification de-duplication and incremental refinement."""
