SELECT * EXCLUDE (window_end, snapshot_ts)
FROM (SELECT tweet_hash AS hash, window_end, list(tweet) AS content, min(event_time) AS "timestamp"
      FROM cleaned_lines
      WHERE value IS NOT NULL
      GROUP BY tweet_hash, window_end
      QUALIFY window_end = max(window_end) OVER (PARTITION BY tweet_hash))
ASOF LEFT JOIN ok_snapshots ON window_end >= snapshot_ts
