"""Streaming jobs that update result tables incrementally."""
