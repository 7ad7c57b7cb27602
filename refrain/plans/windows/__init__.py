"""Jobs that aggregate copies of a message over time windows."""
