SELECT partial_id, tweet_hash, coalesce(len(tweets), 0) AS copies, newest.*
FROM window_partials LEFT JOIN (SELECT * FROM ok_snapshots ORDER BY snapshot_ts DESC LIMIT 1) AS newest ON true
