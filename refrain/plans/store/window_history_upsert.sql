SELECT * EXCLUDE (snapshot_ts)
FROM (SELECT tweet_hash AS hash, window_end, list(tweet ORDER BY appended_at, record_id) AS content,
             first(event_time ORDER BY appended_at, record_id) AS "timestamp"
      FROM ok_records GROUP BY ALL)
ASOF LEFT JOIN ok_snapshots ON window_end >= snapshot_ts
