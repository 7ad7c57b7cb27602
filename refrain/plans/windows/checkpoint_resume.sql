SELECT tweet_hash, window_start, tweets, event_time,
       (SELECT min(day) FROM event_deliveries WHERE newest_after >= window_end) AS run_day
FROM (SELECT tweet_hash, window_start, window_end, list(tweet ORDER BY arrived_at, event_id) AS tweets,
             first(event_time ORDER BY arrived_at, event_id) AS event_time
      FROM usable_events JOIN event_deliveries ON day = arrived_at::DATE
      WHERE newest_before IS NULL OR window_end > newest_before
      GROUP BY ALL)
WHERE window_end <= (SELECT max(newest_after) FROM event_deliveries)
