"""Enrichment jobs for statistics snapshots and their counters."""
