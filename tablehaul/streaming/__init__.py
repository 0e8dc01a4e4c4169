"""Streaming writes to destination tables, with exactly-once semantics across restarts."""
