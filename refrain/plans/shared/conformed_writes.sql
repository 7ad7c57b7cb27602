-- Each enriched window result as a document.
SELECT write_id, make_timestamp(epoch_us(window_end)) AS window_end, coalesce(ok, false) AS ok,
       tweet_hash AS hash, tweets AS content, event_time AS "timestamp", COLUMNS('_count$')
FROM enriched_windows LEFT JOIN checked_stats USING (stats)
