WITH marked AS (
    SELECT *,
           max(event_ts) OVER (ORDER BY arrived_at, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM usable_events),
delays AS (SELECT unnest([0, 1, 5, 20, 60, 600, 3600, 86400])::BIGINT AS delay_seconds),
losses AS (
    SELECT delay_seconds, count(*) AS copies, count(*) FILTER (window_end <= mark - to_seconds(delay_seconds)) AS lost
    FROM (SELECT *, unnest((SELECT list(delay_seconds) FROM delays)) AS delay_seconds FROM marked)
    GROUP BY delay_seconds, tweet_hash, window_start)
SELECT delay_seconds, coalesce(sum(copies), 0)::BIGINT AS event_count, coalesce(sum(lost), 0)::BIGINT AS lost_events,
       count(*) FILTER (lost > 0) AS damaged_groups, count(*) FILTER (lost = copies) AS lost_groups
FROM delays LEFT JOIN losses USING (delay_seconds)
GROUP BY ALL
