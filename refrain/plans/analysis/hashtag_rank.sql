WITH RECURSIVE uses AS MATERIALIZED (SELECT line_id, tweet_hash, unnest(hashtags) AS hashtag FROM line_markup),
edges AS MATERIALIZED (
    SELECT this.hashtag, other.hashtag AS neighbour, count(DISTINCT this.tweet_hash) AS weight
    FROM uses AS this JOIN uses AS other ON other.line_id = this.line_id AND other.hashtag != this.hashtag
    GROUP BY ALL),
tags AS MATERIALIZED (
    SELECT hashtag, sum(weight)::BIGINT AS strength, count(*) OVER () AS n FROM edges GROUP BY hashtag),
scores AS (
    SELECT 0 AS iteration, hashtag, 1 / n AS score FROM tags
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15::DOUBLE / n + 0.85 * sum(score * weight / strength)
    FROM scores JOIN edges USING (hashtag) JOIN tags USING (hashtag)
    WHERE iteration < 20
    GROUP BY iteration, neighbour, n)
SELECT hashtag, strength, score FROM scores JOIN tags USING (hashtag) WHERE iteration = 20
