SELECT record_id, status, tweet_hash, tweet, event_time, event_ts FROM decoded_records
