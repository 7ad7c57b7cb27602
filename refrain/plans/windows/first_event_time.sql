SELECT tweet_hash, window_start, first(event_time ORDER BY arrived_at, event_id) AS event_time,
       min(event_ts) AS earliest_ts
FROM usable_events
GROUP BY ALL
