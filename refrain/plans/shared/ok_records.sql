-- The good topic records, each with its 20-second window.
SELECT *, time_bucket(INTERVAL 20 SECOND, event_ts) AS window_start, window_start + INTERVAL 20 SECOND AS window_end
FROM decoded_records
WHERE status = 'ok'
