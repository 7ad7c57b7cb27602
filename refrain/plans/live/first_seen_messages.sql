SELECT tweet_hash, event_id, arrived_at, tweet, event_time
FROM usable_events ANTI JOIN stored_documents ON hash = tweet_hash
QUALIFY row_number() OVER (PARTITION BY tweet_hash ORDER BY arrived_at, event_id) = 1
