"""Structured Streaming jobs that incrementally update labels, statistics and centroids."""
