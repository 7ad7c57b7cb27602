"""Batch reports on raw lines, the topic, messages and the store, implemented as DataFrame transformations."""
