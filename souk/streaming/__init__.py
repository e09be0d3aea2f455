"""Structured Streaming jobs that keep analyses current as raw rows arrive."""
