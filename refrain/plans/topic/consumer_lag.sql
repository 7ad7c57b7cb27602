WITH reached AS (
    SELECT *, (SELECT max(topic_offset) + 1 FROM topic_records AS record
               WHERE record.topic_partition = saved.topic_partition AND appended_at <= committed_at) AS end_offset
    FROM offset_commits AS saved)
SELECT commit_id, group_name, topic_partition, make_timestamp(epoch_us(committed_at)) AS committed_at, end_offset,
       CASE WHEN end_offset IS NOT NULL THEN greatest(end_offset - next_offset, 0) END AS offset_lag,
       coalesce(next_offset < lag(next_offset) OVER (
           PARTITION BY group_name, topic_partition ORDER BY reached.committed_at, commit_id), false) AS rewound
FROM reached
