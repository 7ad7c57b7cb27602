WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT event_id, tweet_hash, arrived_at,
           row_number() OVER (PARTITION BY tweet_hash ORDER BY arrived_at, event_id) AS n
    FROM usable_events),
hops AS MATERIALIZED (
    SELECT this.tweet_hash, this.n, later.n AS next_n
    FROM numbered AS this
    ASOF JOIN (SELECT tweet_hash, arrived_at, min(n) AS n FROM numbered GROUP BY ALL) AS later
      ON later.tweet_hash = this.tweet_hash AND later.arrived_at >= this.arrived_at + INTERVAL 20 SECOND),
passed AS (
    SELECT tweet_hash, n, 0::BIGINT AS suppressed_before FROM numbered WHERE n = 1
    UNION ALL
    SELECT tweet_hash, next_n, next_n - n - 1 FROM passed JOIN hops USING (tweet_hash, n))
SELECT event_id, tweet_hash, arrived_at, suppressed_before FROM passed JOIN numbered USING (tweet_hash, n)
