SELECT event_id, tweet_hash, sha256(tweet) AS content_hash FROM message_events
