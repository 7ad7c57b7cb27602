-- The archived events with a hash and a readable time, each with its 20-second window.
SELECT *, time_bucket(INTERVAL 20 SECOND, event_ts) AS window_start, window_start + INTERVAL 20 SECOND AS window_end
FROM timed_events
WHERE tweet_hash IS NOT NULL AND event_ts IS NOT NULL
