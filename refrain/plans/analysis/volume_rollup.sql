SELECT grain, time_bucket(to_seconds(seconds), event_ts) AS period_start, count(*) AS event_count,
       count(DISTINCT tweet_hash) AS message_count, count(*) FILTER (tweet IS NULL OR tweet = '') AS empty_count,
       (event_count - message_count) / event_count AS repeat_share
FROM (SELECT *, unnest(['window', 'minute', 'hour', 'day']) AS grain, unnest([20, 60, 3600, 86400]) AS seconds
      FROM usable_events)
GROUP BY grain, period_start
