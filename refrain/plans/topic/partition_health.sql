WITH steps AS (
    SELECT *, greatest(topic_offset - lag(topic_offset) OVER by_offset - 1, 0) AS skipped,
           greatest(epoch_us(appended_at) - lag(epoch_us(appended_at)) OVER by_offset, 0) AS silence_us
    FROM decoded_records
    WINDOW by_offset AS (PARTITION BY topic_partition ORDER BY topic_offset))
SELECT topic_partition, date_trunc('hour', appended_at) AS hour_start, count(*) AS record_count,
       count(*) FILTER (status != 'ok') AS bad_records, sum(skipped)::BIGINT AS skipped_offsets,
       count(*) FILTER (silence_us > 5000000) AS idle_spells, max(silence_us) AS longest_silence_us
FROM steps
GROUP BY ALL
