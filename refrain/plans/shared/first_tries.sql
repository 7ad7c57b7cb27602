-- The topic records that do not follow one with the same source id within ten minutes.
SELECT record_id, source_id, make_timestamp(epoch_us(appended_at)) AS appended_at, value
FROM topic_records AS record
QUALIFY source_id IS NULL OR coalesce(
    epoch_us(record.appended_at)
        - lag(epoch_us(record.appended_at)) OVER (PARTITION BY source_id ORDER BY record.appended_at, record_id)
        > 600000000, true)
