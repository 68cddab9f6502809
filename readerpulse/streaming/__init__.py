"""Structured Streaming jobs that incrementally update tables as hits and account shards arrive."""
