SELECT line_id, tweet, tweet_hash FROM cleaned_lines
