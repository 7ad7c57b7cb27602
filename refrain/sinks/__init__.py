"""Data sinks: topics, append-only tables, keyed tables and catalog registration."""
