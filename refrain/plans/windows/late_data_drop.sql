SELECT event_id, tweet_hash, tweet, window_end, newest_before AS watermark_ts
FROM usable_events JOIN event_deliveries ON day = arrived_at::DATE
WHERE window_end <= newest_before
