"""Structured Streaming jobs that consume the raw topics."""
