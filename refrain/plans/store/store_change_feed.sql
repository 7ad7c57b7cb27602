WITH versions AS (
    SELECT NULL::BIGINT AS write_id, * FROM stored_documents
    UNION ALL BY NAME
    SELECT * EXCLUDE (window_end, ok) FROM conformed_writes WHERE ok),
paired AS (
    SELECT *, lag(versions) OVER (PARTITION BY hash ORDER BY write_id NULLS FIRST) AS replaced FROM versions)
SELECT write_id, CASE WHEN replaced IS NULL THEN 'insert' ELSE 'update' END AS operation,
       list_where(
           ['content', 'timestamp', 'total_cases_count', 'total_deaths_count', 'total_recovered_count',
            'new_cases_count', 'new_deaths_count', 'new_recovered_count', 'active_cases_count', 'critical_cases_count'],
           [replaced IS NULL OR differs FOR differs IN [
               content IS DISTINCT FROM replaced.content,
               "timestamp" IS DISTINCT FROM replaced."timestamp",
               total_cases_count IS DISTINCT FROM replaced.total_cases_count,
               total_deaths_count IS DISTINCT FROM replaced.total_deaths_count,
               total_recovered_count IS DISTINCT FROM replaced.total_recovered_count,
               new_cases_count IS DISTINCT FROM replaced.new_cases_count,
               new_deaths_count IS DISTINCT FROM replaced.new_deaths_count,
               new_recovered_count IS DISTINCT FROM replaced.new_recovered_count,
               active_cases_count IS DISTINCT FROM replaced.active_cases_count,
               critical_cases_count IS DISTINCT FROM replaced.critical_cases_count]]) AS changed_fields,
       replaced."timestamp" AS previous_timestamp, * EXCLUDE (write_id, replaced)
FROM paired
WHERE write_id IS NOT NULL AND len(changed_fields) > 0
