-- Each topic record with its event and status. DuckDB's parser allows trailing commas, NaN and Infinity,
-- so those are looked for outside of strings; and it takes the first of repeated names, so lists are reversed.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(value) AND regexp_matches(value, '^\s*\{')
                    AND NOT regexp_matches(regexp_replace(value, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[}\]]|nan|inf')
                   THEN value END AS object
    FROM topic_records),
fields AS (
    SELECT *, list_reverse(json_keys(object)) AS names, list_reverse(json_extract_string(object, '$.*')) AS texts,
           texts[list_position(names, 'tweet_hash')] AS tweet_hash,
           texts[list_position(names, 'tweet')] AS tweet,
           texts[list_position(names, 'event_time')] AS event_time
    FROM objects)
SELECT record_id, topic_partition, topic_offset, make_timestamp(epoch_us(appended_at)) AS appended_at,
       tweet_hash, tweet, event_time,
       CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
             AND event_time >= '0001' AND tweet_hash IS NOT NULL THEN try_cast(event_time AS TIMESTAMP) END AS event_ts,
       CASE WHEN object IS NULL THEN 'bad_json'
            WHEN tweet_hash IS NULL THEN 'no_hash'
            WHEN event_ts IS NULL THEN 'bad_time'
            ELSE 'ok' END AS status
FROM fields
