SELECT * EXCLUDE (snapshot_ts)
FROM (SELECT tweet_hash AS hash, list(tweet) AS content, min(event_time) AS "timestamp"
      FROM cleaned_lines
      WHERE value IS NOT NULL
        AND epoch_us(window_end) <= (SELECT max(received_us) FROM cleaned_lines WHERE value IS NOT NULL)
      GROUP BY tweet_hash, window_end
      QUALIFY window_end = max(window_end) OVER (PARTITION BY tweet_hash))
LEFT JOIN (SELECT * FROM ok_snapshots ORDER BY snapshot_ts DESC LIMIT 1) ON true
