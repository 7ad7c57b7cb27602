SELECT event_id, json_object('tweet_hash', tweet_hash, 'tweet', tweet, 'event_time', event_time)::VARCHAR AS value
FROM message_events
