"""Preparing text for language-model training: sharding, mixing, deduplication, filters and scores."""
