WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY value) AS variant_lines
    FROM (SELECT DISTINCT * FROM cleaned_lines WHERE value IS NOT NULL))
SELECT tweet_hash, tweet, count(*) AS line_count, count(DISTINCT value) AS variant_count,
       count(DISTINCT feed_id) AS feed_count,
       first(value ORDER BY variant_lines DESC, value) AS top_variant, max(variant_lines) AS top_variant_lines
FROM lines
GROUP BY ALL
HAVING variant_count > 1
