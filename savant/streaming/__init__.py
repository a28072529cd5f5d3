"""Incremental consumption of dump files with Structured Streaming."""
