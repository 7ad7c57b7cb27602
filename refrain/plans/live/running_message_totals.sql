SELECT tweet_hash, count(*) AS copies, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       last(tweet ORDER BY arrived_at, event_id) FILTER (tweet IS NOT NULL) AS last_tweet
FROM usable_events
GROUP BY ALL
