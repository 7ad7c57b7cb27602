SELECT * EXCLUDE (window_end) FROM conformed_writes
