SELECT tweet_hash, window_start, window_end, list(tweet ORDER BY arrived_at, event_id) AS tweets, count(*) AS copies,
       first(event_time ORDER BY arrived_at, event_id) AS event_time
FROM usable_events
GROUP BY ALL
