WITH closed AS (
    SELECT *, (SELECT min(day) FROM event_deliveries WHERE newest_after >= window_end) + INTERVAL 1 DAY AS day_end
    FROM (SELECT tweet_hash, window_start, window_end, count(*) AS copies
          FROM usable_events JOIN event_deliveries ON day = arrived_at::DATE
          WHERE newest_before IS NULL OR window_end > newest_before
          GROUP BY ALL))
SELECT * EXCLUDE (window_end, day_end)
FROM closed ASOF LEFT JOIN ok_snapshots ON day_end > snapshot_ts
WHERE day_end IS NOT NULL
