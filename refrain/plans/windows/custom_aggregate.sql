WITH steps AS (
    SELECT *, row_number() OVER arrivals > 1 AND tweet IS DISTINCT FROM lag(tweet) OVER arrivals AS changed,
           event_ts < max(event_ts) OVER arrivals AS behind
    FROM usable_events
    WINDOW arrivals AS (PARTITION BY tweet_hash, window_start ORDER BY arrived_at, event_id))
SELECT tweet_hash, window_start, count(*) AS copies, count(*) FILTER (changed) AS text_changes,
       count(*) FILTER (behind) AS out_of_order, last(tweet ORDER BY arrived_at, event_id) AS last_tweet
FROM steps
GROUP BY ALL
