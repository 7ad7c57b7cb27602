SELECT event_id, event_ts, epoch_ms(time_bucket(INTERVAL 1 MILLISECOND, event_ts)) AS epoch_ms,
       event_ts IS NOT NULL AND tweet_hash IS NOT NULL AS usable
FROM timed_events
