SELECT * EXCLUDE (window_end, snapshot_ts)
FROM (SELECT tweet_hash AS hash, window_end, list(tweet ORDER BY appended_at, record_id) AS content,
             first(event_time ORDER BY appended_at, record_id) AS "timestamp"
      FROM ok_records SEMI JOIN first_tries USING (record_id)
      GROUP BY tweet_hash, window_end
      QUALIFY window_end = max(window_end) OVER (PARTITION BY tweet_hash))
ASOF LEFT JOIN ok_snapshots ON window_end >= snapshot_ts
