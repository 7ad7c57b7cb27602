WITH counts AS (
    SELECT tweet_hash, window_start, count(*) AS copies,
           epoch_us(window_start) // 20000000 - row_number() OVER (PARTITION BY tweet_hash ORDER BY window_start) AS run
    FROM usable_events GROUP BY tweet_hash, window_start)
SELECT tweet_hash, count(*) AS window_count, min(window_start) AS first_window, max(window_start) AS last_window,
       first(window_start ORDER BY copies DESC, window_start) AS peak_window, max(copies) AS peak_copies,
       max(streak) AS longest_streak, (sum(copies) - last(copies ORDER BY window_start))::BIGINT AS overwritten_copies
FROM (SELECT *, count(*) OVER (PARTITION BY tweet_hash, run) AS streak FROM counts)
GROUP BY ALL
