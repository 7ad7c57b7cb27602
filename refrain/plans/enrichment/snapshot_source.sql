SELECT entry_id, make_timestamp(epoch_us(snapshot_ts)) AS snapshot_ts, row_pos, coalesce(ok, false) AS ok,
       COLUMNS('_count$')
FROM stat_snapshots LEFT JOIN checked_stats USING (stats)
