"""Structured Streaming jobs that keep rollups current as traffic rows arrive."""
