SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS event_count,
       count(*) FILTER (snapshot_ts IS NULL) AS bare_events,
       count(*) FILTER (snapshot_ts < window_end - INTERVAL 30 MINUTE) AS stale_events,
       max(epoch_us(window_end) - epoch_us(snapshot_ts)) AS greatest_age_us
FROM usable_events ASOF LEFT JOIN ok_snapshots ON window_end >= snapshot_ts
GROUP BY ALL
