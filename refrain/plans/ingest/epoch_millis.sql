SELECT event_id, epoch_ms(time_bucket(INTERVAL 1 MILLISECOND, event_ts)) AS epoch_ms FROM timed_events
