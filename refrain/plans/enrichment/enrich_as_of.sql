SELECT *
FROM (SELECT tweet_hash, window_end, count(*) AS copies FROM usable_events GROUP BY ALL)
ASOF LEFT JOIN ok_snapshots ON window_end >= snapshot_ts
