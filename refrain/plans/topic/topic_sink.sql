SELECT tweet_hash, tweet, event_time FROM message_events
