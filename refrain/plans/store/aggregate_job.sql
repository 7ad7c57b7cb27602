WITH marks AS (
    SELECT appended_at::DATE AS day,
           max(max(event_ts)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM ok_records GROUP BY day),
written AS (
    SELECT tweet_hash AS hash, list(tweet ORDER BY appended_at, record_id) AS content,
           first(event_time ORDER BY appended_at, record_id) AS "timestamp"
    FROM ok_records JOIN marks ON day = appended_at::DATE
    WHERE (newest_before IS NULL OR window_end > newest_before) AND window_end <= (SELECT max(event_ts) FROM ok_records)
    GROUP BY tweet_hash, window_end
    QUALIFY window_end = max(window_end) OVER (PARTITION BY tweet_hash))
SELECT * EXCLUDE (snapshot_ts)
FROM written LEFT JOIN (SELECT * FROM ok_snapshots ORDER BY snapshot_ts DESC LIMIT 1) ON true
UNION ALL
SELECT * FROM stored_documents ANTI JOIN written USING (hash)
