"""Incremental, restart-safe jobs built on Structured Streaming."""
