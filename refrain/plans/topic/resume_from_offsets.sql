SELECT topic_partition, topic_offset, status, tweet_hash, tweet, event_time
FROM decoded_records
LEFT JOIN (SELECT topic_partition, last(next_offset ORDER BY committed_at, commit_id) AS next_offset
           FROM offset_commits WHERE group_name = 'c0' GROUP BY ALL) USING (topic_partition)
WHERE next_offset IS NULL OR topic_offset >= next_offset
