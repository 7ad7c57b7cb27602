SELECT write_id, hash, row_number() OVER writes AS version_no, lead(write_id) OVER writes AS replaced_by, window_end,
       window_end < max(window_end) OVER writes AS went_back, coalesce(len(content), 0) AS copies, total_cases_count
FROM (SELECT DISTINCT * FROM conformed_writes WHERE ok)
WINDOW writes AS (PARTITION BY hash ORDER BY write_id)
