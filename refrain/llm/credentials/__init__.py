"""Secret detection and redaction."""
