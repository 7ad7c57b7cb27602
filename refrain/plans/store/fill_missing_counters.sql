WITH filled AS (
    SELECT hash, content, "timestamp", ok_snapshots.* EXCLUDE (snapshot_ts), snapshot_ts AS filled_from
    FROM (SELECT * FROM timed_documents WHERE COLUMNS('_count$') IS NULL AND document_ts IS NOT NULL)
    ASOF JOIN ok_snapshots ON time_bucket(INTERVAL 20 SECOND, document_ts) + INTERVAL 20 SECOND >= snapshot_ts)
SELECT * FROM filled
UNION ALL
SELECT *, NULL FROM stored_documents ANTI JOIN filled USING (hash)
