SELECT tweet_hash, window_start, count(*) AS copies, first(event_time ORDER BY arrived_at, event_id) AS event_time
FROM usable_events JOIN event_deliveries ON day = arrived_at::DATE
WHERE (newest_before IS NULL OR window_end > newest_before - INTERVAL 10 MINUTE)
  AND window_end <= (SELECT max(newest_after) FROM event_deliveries) - INTERVAL 10 MINUTE
GROUP BY ALL
