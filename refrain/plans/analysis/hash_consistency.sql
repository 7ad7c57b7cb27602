SELECT tweet_hash, tweet, count(*) AS event_count, count(*) OVER (PARTITION BY tweet) AS hashes_of_text,
       count(*) OVER (PARTITION BY tweet_hash) AS texts_of_hash
FROM message_events
WHERE tweet_hash IS NOT NULL AND tweet IS NOT NULL
GROUP BY tweet_hash, tweet
QUALIFY hashes_of_text > 1 OR texts_of_hash > 1
