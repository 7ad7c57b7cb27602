"""Jobs that read, write and monitor topics."""
