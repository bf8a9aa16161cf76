"""Structured Streaming jobs and the incremental customer store."""
