SELECT * FROM (
    SELECT hash, unnest([
        CASE WHEN content IS NULL OR len(content) = 0 THEN 'no_content' END,
        CASE WHEN list_count(content) < len(content) THEN 'null_text' END,
        CASE WHEN len(list_distinct(content)) > 1 THEN 'mixed_content' END,
        CASE WHEN document_ts IS NULL THEN 'bad_timestamp' END,
        CASE WHEN list_count(counters) < 8 THEN 'null_counter' END,
        CASE WHEN list_min(counters) < 0 THEN 'negative_counter' END,
        CASE WHEN total_cases_count != total_deaths_count::HUGEINT + total_recovered_count + active_cases_count
             THEN 'unbalanced' END]) AS broken_rule
    FROM (SELECT *, list_value(*COLUMNS('_count$')) AS counters FROM timed_documents))
WHERE broken_rule IS NOT NULL
