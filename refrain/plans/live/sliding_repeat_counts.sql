SELECT tweet_hash, window_start - to_seconds(back) AS window_start, count(*) AS copies,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM (SELECT *, unnest([0, 20, 40]) AS back FROM usable_events)
GROUP BY ALL
HAVING copies >= 2
