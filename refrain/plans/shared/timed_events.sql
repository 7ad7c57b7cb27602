-- Each archived event with the time that its text spells.
SELECT event_id, make_timestamp(epoch_us(arrived_at)) AS arrived_at, tweet_hash, tweet, event_time,
       CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
             AND event_time >= '0001' THEN try_cast(event_time AS TIMESTAMP) END AS event_ts
FROM message_events
