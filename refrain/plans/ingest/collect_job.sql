SELECT tweet_hash, tweet, event_time FROM cleaned_lines WHERE value IS NOT NULL
