WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT DISTINCT tweet_hash, tweet FROM message_events WHERE tweet_hash IS NOT NULL),
ties AS MATERIALIZED (
    SELECT unnest([tweet_hash, hub]) AS tweet_hash, unnest([hub, tweet_hash]) AS neighbour
    FROM (SELECT tweet_hash, min(tweet_hash) OVER (PARTITION BY tweet) AS hub FROM pairs WHERE tweet IS NOT NULL)),
labels(tweet_hash, canonical_hash) USING KEY (tweet_hash) AS (
    SELECT DISTINCT tweet_hash, tweet_hash FROM pairs
    UNION ALL
    SELECT neighbour, min(labels.canonical_hash)
    FROM labels JOIN ties USING (tweet_hash) JOIN recurring.labels AS known ON known.tweet_hash = neighbour
    WHERE labels.canonical_hash < known.canonical_hash
    GROUP BY neighbour)
SELECT tweet_hash, canonical_hash, count(*) OVER (PARTITION BY canonical_hash) AS hash_count,
       (sum(count(*)) OVER (PARTITION BY canonical_hash))::BIGINT AS group_events
FROM message_events JOIN labels USING (tweet_hash)
GROUP BY tweet_hash, canonical_hash
