-- Each raw line as an event, with the end of its 20-second window.
SELECT line_id, feed_id, received_us, value, text_1 != value AS is_repost,
       text_6 AS tweet, sha256(text_6) AS tweet_hash,
       strftime(make_timestamp(received_us), '%Y-%m-%d %H:%M:%S.%f') AS event_time,
       time_bucket(INTERVAL 20 SECOND, make_timestamp(received_us)) + INTERVAL 20 SECOND AS window_end
FROM cleaning_stages
