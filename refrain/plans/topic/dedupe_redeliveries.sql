SELECT record_id, source_id, appended_at, value FROM first_tries
