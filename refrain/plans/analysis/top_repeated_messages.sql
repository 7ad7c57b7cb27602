SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, tweet_hash))::INTEGER AS place,
       tweet_hash, first(tweet ORDER BY arrived_at, event_id) AS tweet, count(*) AS copies,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS traffic_share
FROM (SELECT *, date_trunc('hour', event_ts) AS hour_start FROM usable_events)
GROUP BY hour_start, tweet_hash
QUALIFY place <= 10
