WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT DISTINCT tweet_hash, unnest(links) AS link FROM line_markup WHERE tweet != ''),
ties AS MATERIALIZED (
    SELECT unnest([tweet_hash, hub]) AS tweet_hash, unnest([hub, tweet_hash]) AS neighbour
    FROM (SELECT tweet_hash, min(tweet_hash) OVER (PARTITION BY link) AS hub FROM pairs)),
labels(tweet_hash, campaign) USING KEY (tweet_hash) AS (
    SELECT DISTINCT tweet_hash, tweet_hash FROM pairs
    UNION ALL
    SELECT neighbour, min(labels.campaign)
    FROM labels JOIN ties USING (tweet_hash) JOIN recurring.labels AS known ON known.tweet_hash = neighbour
    WHERE labels.campaign < known.campaign
    GROUP BY neighbour)
SELECT tweet_hash, campaign, message_count, link_count
FROM labels
JOIN (SELECT campaign, count(DISTINCT tweet_hash) AS message_count, count(DISTINCT link) AS link_count
      FROM labels JOIN pairs USING (tweet_hash) GROUP BY campaign) USING (campaign)
