"""Structured Streaming variants of the sync: the snapshot read as a stream of versions."""
