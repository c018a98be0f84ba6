"""Structured Streaming jobs that keep the latest parsed state per key."""
