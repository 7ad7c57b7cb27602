SELECT * EXCLUDE (document_ts, new_hash) REPLACE (new_hash AS hash), rekeyed.hash AS old_hash,
       count(*) OVER (PARTITION BY new_hash) AS merged_count
FROM (SELECT *, sha256([text FOR text IN content IF text IS NOT NULL][1]) AS new_hash FROM timed_documents) AS rekeyed
WHERE new_hash IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY new_hash ORDER BY document_ts DESC NULLS LAST, rekeyed.hash DESC) = 1
