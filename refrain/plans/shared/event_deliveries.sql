-- Each day of arrivals with the newest event time before and after it.
SELECT arrived_at::DATE AS day,
       max(max(event_ts)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before,
       max(max(event_ts)) OVER (ORDER BY day) AS newest_after
FROM usable_events
GROUP BY day
