WITH objects AS MATERIALIZED (
    SELECT record_id, decoded_records.appended_at, status, value
    FROM decoded_records JOIN topic_records USING (record_id)
    WHERE status != 'bad_json'),
listed AS (
    SELECT *, list_reverse(json_keys(value)) AS names, list_reverse(json_type(value, '$.*')) AS kinds FROM objects),
sent AS (
    SELECT *, unnest(list_distinct(names || ['tweet_hash', 'tweet', 'event_time'])) AS field_name FROM listed),
daily AS (
    SELECT appended_at::DATE AS appended_day, field_name,
           CASE coalesce(kinds[list_position(names, field_name)], '')
               WHEN '' THEN 'absent' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
               WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
           field_name IN ('tweet_hash', 'tweet', 'event_time') AS declared,
           count(*) AS record_count, count(*) FILTER (status != 'ok') AS rejected_count,
           first(record_id ORDER BY appended_at, record_id) AS first_record_id
    FROM sent GROUP BY ALL)
SELECT *, min(appended_day) OVER (PARTITION BY field_name, json_type) AS first_day FROM daily
