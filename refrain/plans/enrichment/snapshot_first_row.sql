SELECT make_timestamp(epoch_us(snapshot_ts)) AS snapshot_ts, max(entry_id) AS entry_id,
       last(stats ORDER BY landed.entry_id) AS stats
FROM stat_snapshots AS landed
WHERE row_pos = 0
GROUP BY ALL
