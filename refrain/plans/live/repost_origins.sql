SELECT repost.line_id, repost.tweet_hash, origin.line_id AS origin_line_id,
       repost.received_us - origin.received_us AS delay_us
FROM (SELECT * FROM line_markup WHERE is_repost AND tweet != '') AS repost
LEFT JOIN (SELECT * FROM line_markup WHERE NOT is_repost) AS origin
  ON origin.tweet_hash = repost.tweet_hash
 AND origin.received_us BETWEEN repost.received_us - 600000000 AND repost.received_us
QUALIFY row_number() OVER (PARTITION BY repost.line_id ORDER BY origin.received_us DESC, origin.line_id DESC) = 1
