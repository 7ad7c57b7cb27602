SELECT tweet_hash, count(*) AS copies FROM cleaned_lines WHERE value IS NOT NULL GROUP BY ALL
