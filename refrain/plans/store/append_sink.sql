SELECT * EXCLUDE (write_id, window_end, ok) FROM conformed_writes WHERE ok
