WITH in_topic AS (
    SELECT tweet_hash AS hash, window_start AS topic_window, count(*) AS topic_copies
    FROM ok_records
    GROUP BY tweet_hash, window_start
    QUALIFY window_start = max(window_start) OVER (PARTITION BY tweet_hash)),
in_store AS (
    SELECT hash, time_bucket(INTERVAL 20 SECOND, document_ts) AS stored_window,
           coalesce(len(content), 0) AS stored_copies
    FROM timed_documents)
SELECT hash,
       CASE WHEN in_store.hash IS NULL THEN 'missing'
            WHEN in_topic.hash IS NULL THEN 'orphan'
            WHEN stored_window IS NULL THEN 'unreadable'
            WHEN stored_window < topic_window THEN 'behind'
            WHEN stored_window > topic_window THEN 'ahead'
            WHEN stored_copies != topic_copies THEN 'miscounted'
            ELSE 'match' END AS status,
       topic_window, stored_window, topic_copies, stored_copies
FROM in_topic FULL JOIN in_store USING (hash)
