"""Structured Streaming versions of the jobs: files or rows arriving over time."""
