WITH documents AS (
    SELECT 'sha256:' || sha256(tweet) AS hash, make_timestamp(min(received_us))::DATE AS event_day,
           make_timestamp(min(received_us)) AS first_ts, nullif(tweet, '') AS tweet, count(*) AS copies,
           (SELECT total_cases_count FROM ok_snapshots ORDER BY snapshot_ts DESC LIMIT 1) AS total_cases_count
    FROM spaced_lines
    WHERE epoch_us(window_end) <= (SELECT max(received_us) FROM spaced_lines)
    GROUP BY spaced_lines.tweet, window_end)
SELECT 'log' AS store_name, * FROM documents
UNION ALL
SELECT 'daily', * FROM documents QUALIFY first_ts = max(first_ts) OVER (PARTITION BY hash, event_day)
