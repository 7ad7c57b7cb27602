WITH gaps AS (
    SELECT feed_id, at_us, lead(at_us) OVER (PARTITION BY feed_id ORDER BY at_us) AS next_us,
           coalesce(next_us, max(at_us) OVER ()) AS until_us
    FROM (SELECT DISTINCT feed_id, epoch_us(received_at) AS at_us FROM raw_lines))
SELECT feed_id, make_timestamp(at_us) AS silent_from, make_timestamp(until_us) AS silent_until,
       until_us - at_us AS silence_us, next_us IS NULL AS ongoing
FROM gaps
WHERE silence_us > 300000000
