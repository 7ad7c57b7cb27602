WITH hosts AS (
    SELECT *, regexp_replace(translate(regexp_extract(regexp_replace(link, '^https?://', ''), '^[^/?#:]*'),
                                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                             '^www\.', '') AS host
    FROM (SELECT *, unnest(links) AS link FROM line_markup))
SELECT make_timestamp(received_us)::DATE AS received_day, host, count(DISTINCT line_id) AS line_count,
       count(DISTINCT line_id) FILTER (is_repost) AS repost_count, count(DISTINCT tweet_hash) AS message_count,
       count(DISTINCT link) AS link_count
FROM hosts
WHERE host != ''
GROUP BY ALL
