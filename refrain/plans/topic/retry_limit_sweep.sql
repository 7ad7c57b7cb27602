WITH pauses AS (
    SELECT epoch_us(appended_at)
           - lag(epoch_us(appended_at)) OVER (PARTITION BY source_id ORDER BY appended_at) AS pause_us
    FROM topic_records
    WHERE source_id IS NOT NULL)
SELECT retry_seconds,
       (SELECT count(*) FROM pauses WHERE pause_us <= retry_seconds * 1000000) AS caught_retries,
       (SELECT count(*) FROM pauses WHERE pause_us > retry_seconds * 1000000) AS missed_retries
FROM (SELECT unnest([1, 10, 60, 600, 3600, 86400])::BIGINT AS retry_seconds)
