WITH days AS (SELECT appended_at::DATE AS day, max(event_ts) AS newest FROM ok_records GROUP BY day),
closed AS (SELECT *, (SELECT min(day) FROM days WHERE newest >= window_end) AS closed_day FROM ok_records),
judged AS (
    SELECT *, CASE WHEN closed_day IS NULL THEN 'open'
                   WHEN closed_day < appended_at::DATE THEN 'late'
                   WHEN window_end < max(window_end) FILTER (closed_day >= appended_at::DATE)
                                     OVER (PARTITION BY tweet_hash) THEN 'overwritten'
                   ELSE 'stored' END AS fate
    FROM closed)
SELECT record_id, tweet_hash, window_end, closed_day, fate,
       CASE WHEN fate = 'stored' THEN row_number() OVER (PARTITION BY tweet_hash, fate ORDER BY appended_at, record_id)
       END AS content_position
FROM judged
UNION ALL
SELECT record_id, tweet_hash, NULL, NULL, 'quarantined', NULL FROM decoded_records WHERE status != 'ok'
