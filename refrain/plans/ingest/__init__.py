"""Ingestion jobs that convert raw lines to topic events and decode those events."""
