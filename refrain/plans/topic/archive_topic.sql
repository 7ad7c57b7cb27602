SELECT event_ts::DATE AS event_day, hour(event_ts)::INTEGER AS event_hour, count(*) AS record_count,
       count(DISTINCT tweet_hash) AS message_count, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM ok_records
GROUP BY ALL
