SELECT tweet_hash, window_start, list(tweet ORDER BY arrived_at, event_id) AS tweets FROM usable_events GROUP BY ALL
