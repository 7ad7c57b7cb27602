WITH gaps AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY tweet_hash ORDER BY event_ts) + INTERVAL 60 SECOND AS opens
    FROM usable_events)
SELECT tweet_hash, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS copies,
       first(event_id ORDER BY arrived_at, event_id) AS first_event_id
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY tweet_hash ORDER BY event_ts) AS session_no FROM gaps)
GROUP BY tweet_hash, session_no
