-- Each hour's volume with the counters at its end and their growth since its start.
SELECT hour_start, event_count, message_count, closing.total_cases_count, closing.total_deaths_count,
       try(closing.total_cases_count - opening.total_cases_count) AS cases_added,
       try(closing.total_deaths_count - opening.total_deaths_count) AS deaths_added
FROM (SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS event_count,
             count(DISTINCT tweet_hash) AS message_count
      FROM usable_events GROUP BY hour_start)
ASOF LEFT JOIN ok_snapshots AS opening ON hour_start >= opening.snapshot_ts
ASOF LEFT JOIN ok_snapshots AS closing ON hour_start + INTERVAL 1 HOUR >= closing.snapshot_ts
