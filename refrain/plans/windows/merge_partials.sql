SELECT tweet_hash, make_timestamp(epoch_us(window_start)) AS window_start,
       flatten(list(coalesce(tweets, []) ORDER BY partial_id)) AS tweets,
       first(event_time ORDER BY partial_id) AS event_time, count(*) AS partial_count,
       sum(coalesce(len(piece.tweets), 0))::BIGINT AS copies
FROM (SELECT DISTINCT * FROM window_partials) AS piece
GROUP BY ALL
