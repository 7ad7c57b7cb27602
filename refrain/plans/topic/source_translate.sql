SELECT record_id, tweet_hash AS old_hash, sha256(tweet) AS tweet_hash, tweet, event_ts FROM ok_records
