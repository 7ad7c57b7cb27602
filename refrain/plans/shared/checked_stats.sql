-- Each distinct statistics record with its counters, converted one by one and as a whole.
WITH objects AS (
    SELECT stats, CASE WHEN json_valid(stats) AND regexp_matches(stats, '^\s*\{')
                        AND NOT regexp_matches(regexp_replace(stats, '"(\\.|[^"\\])*"', '0', 'g'),
                                               '(?i),\s*[}\]]|nan|inf')
                       THEN stats END AS object
    FROM (SELECT stats FROM stat_snapshots UNION SELECT stats FROM enriched_windows)),
converted AS (
    SELECT stats,
           ['/TotalCases', '/TotalDeaths', '/TotalRecovered', '/NewCases', '/NewDeaths', '/NewRecovered',
            '/ActiveCases', '/Serious,Critical'] AS paths,
           [json_type(object, path) FOR path IN paths] AS kinds,
           [json_extract_string(object, path) FOR path IN paths] AS sent,
           [CASE WHEN kinds[n] = 'DOUBLE' THEN try_cast(trunc(try_cast(sent[n] AS DOUBLE)) AS BIGINT)
                 WHEN regexp_full_match(sent[n], ' *[+-]?\d+ *') THEN try_cast(sent[n] AS BIGINT) END
            FOR n IN range(1, 9)] AS numbers
    FROM objects),
judged AS (
    SELECT *, [coalesce(kinds[n] = 'NULL' OR numbers[n] IS NOT NULL, false) FOR n IN range(1, 9)] AS verdicts,
           list_bool_and(verdicts) AS ok,
           CASE WHEN ok THEN numbers END AS counters
    FROM converted)
SELECT stats, numbers, verdicts, ok,
       counters[1] AS total_cases_count, counters[2] AS total_deaths_count, counters[3] AS total_recovered_count,
       counters[4] AS new_cases_count, counters[5] AS new_deaths_count, counters[6] AS new_recovered_count,
       counters[7] AS active_cases_count, counters[8] AS critical_cases_count
FROM judged
