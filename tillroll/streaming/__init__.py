"""Structured Streaming jobs: landing export files and cleaning batches as they arrive."""
