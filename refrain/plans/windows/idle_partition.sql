WITH daily AS (
    SELECT appended_at::DATE AS day, topic_partition, max(event_ts) AS newest, max(appended_at) AS heard
    FROM ok_records GROUP BY ALL),
clocks AS (
    SELECT today.day, max(newest) AS newest, max(heard) AS heard
    FROM (SELECT DISTINCT day FROM daily) AS today JOIN daily ON daily.day <= today.day
    GROUP BY today.day, topic_partition),
marks AS (
    SELECT day, max(min(newest)) OVER (ORDER BY day) AS mark,
           max(min(newest)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before
    FROM (SELECT * FROM clocks QUALIFY heard >= max(heard) OVER (PARTITION BY day) - INTERVAL 5 SECOND)
    GROUP BY day)
SELECT tweet_hash, window_start, copies, (SELECT min(day) FROM marks WHERE mark >= window_end) AS closed_day
FROM (SELECT tweet_hash, window_start, window_end, count(*) AS copies
      FROM ok_records JOIN marks ON day = appended_at::DATE
      WHERE mark_before IS NULL OR window_end > mark_before
      GROUP BY ALL)
WHERE window_end <= (SELECT max(mark) FROM marks)
