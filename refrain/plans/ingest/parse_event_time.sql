SELECT event_id, event_time, event_ts FROM timed_events
