WITH mended AS (
    SELECT record_id, status, coalesce(tweet_hash, sha256(tweet)) AS tweet_hash, tweet,
           CASE WHEN regexp_full_match(event_time, '\d{13}') THEN epoch_ms(try_cast(event_time AS BIGINT))
                WHEN event_time >= '0001' AND regexp_full_match(
                    event_time, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)?')
                THEN make_timestamp(epoch_us(try_cast(
                    if(regexp_matches(event_time, '(Z|[+-]\d\d:\d\d)$'), event_time, event_time || 'Z')
                    AS TIMESTAMPTZ)))
           END AS mended_ts
    FROM decoded_records
    WHERE status != 'ok')
SELECT record_id, status, tweet_hash, tweet, strftime(mended_ts, '%Y-%m-%d %H:%M:%S.%f') AS event_time
FROM mended
WHERE tweet_hash IS NOT NULL AND mended_ts IS NOT NULL
