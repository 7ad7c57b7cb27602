SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, hashtag))::INTEGER AS place,
       hashtag, count(*) AS line_count
FROM (SELECT date_trunc('hour', make_timestamp(received_us)) AS hour_start, unnest(hashtags) AS hashtag
      FROM line_markup)
GROUP BY hour_start, hashtag
QUALIFY place <= 10
