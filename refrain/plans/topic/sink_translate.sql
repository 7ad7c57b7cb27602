SELECT hash AS tweet_hash, content[1] AS tweet, "timestamp" AS event_time, coalesce(len(content), 0) AS copies,
       total_cases_count
FROM stored_documents
