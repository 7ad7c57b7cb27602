SELECT (row_number() OVER (ORDER BY len(content) DESC, hash))::INTEGER AS place, hash,
       [text FOR text IN content IF text IS NOT NULL][1] AS tweet, len(content) AS copies, "timestamp",
       total_cases_count, new_cases_count
FROM stored_documents
WHERE len(content) > 0
QUALIFY place <= 100
