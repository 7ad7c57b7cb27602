"""Exact substring deduplication: find and remove passages that occur more than once."""
