SELECT tweet_hash, window_start, list(tweet ORDER BY arrived_at, event_id) AS tweets,
       first(event_time ORDER BY arrived_at, event_id) AS event_time,
       count(*) FILTER (newest_before IS NULL OR window_end > newest_before) AS emitted_copies,
       count(*) FILTER (window_end <= newest_before) AS late_copies
FROM usable_events JOIN event_deliveries ON day = arrived_at::DATE
GROUP BY ALL
HAVING late_copies > 0
