"""Spark ML models for the message stream."""
