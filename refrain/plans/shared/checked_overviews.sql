-- Each overview's first record, as it was last landed, with its counters.
SELECT make_timestamp(epoch_us(landed.snapshot_ts)) AS snapshot_ts, coalesce(ok, false) AS ok, COLUMNS('_count$')
FROM stat_snapshots AS landed LEFT JOIN checked_stats USING (stats)
WHERE row_pos = 0
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY landed.snapshot_ts)
