WITH written AS (
    SELECT * EXCLUDE (write_id, window_end, ok) FROM conformed_writes
    WHERE ok
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY write_id DESC) = 1)
SELECT *, CASE WHEN hash IN (SELECT hash FROM stored_documents) THEN 'replaced' ELSE 'inserted' END AS outcome
FROM written
UNION ALL
SELECT *, 'untouched' FROM stored_documents ANTI JOIN written USING (hash)
