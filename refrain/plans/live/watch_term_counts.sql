WITH counts AS (
    SELECT date_trunc('hour', event_ts) AS hour_start, term, count(*) AS event_count,
           count(DISTINCT tweet_hash) AS message_count
    FROM (SELECT *, unnest(['fever', 'mask', 'vaccine']) AS term FROM usable_events)
    WHERE list_contains(regexp_extract_all(
        translate(tweet, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[\pL\pN_]+'), term)
    GROUP BY ALL)
SELECT counts.*, new_cases_count
FROM counts ASOF LEFT JOIN ok_snapshots ON hour_start + INTERVAL 1 HOUR >= snapshot_ts
