WITH counts AS (SELECT tweet_hash, window_start, window_end, count(*) AS copies FROM usable_events GROUP BY ALL)
SELECT this.tweet_hash, this.window_start, this.copies, coalesce(earlier.copies, 0) AS previous_copies
FROM counts AS this
LEFT JOIN counts AS earlier ON earlier.tweet_hash = this.tweet_hash AND earlier.window_end = this.window_start
WHERE this.copies >= 5 AND this.copies >= 3 * previous_copies
