SELECT hash, CASE WHEN expired THEN 'archive' ELSE 'store' END AS kept_in,
       CASE WHEN expired THEN document_ts::DATE END AS archive_day, content, "timestamp"
FROM (SELECT *, document_ts < max(document_ts) OVER () - INTERVAL 72 HOUR AS expired FROM timed_documents)
