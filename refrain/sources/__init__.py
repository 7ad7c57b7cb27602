"""Data sources: recorded tables, lines, topics and statistics snapshots."""
