SELECT write_id,
       unnest(['total_cases_count', 'total_deaths_count', 'total_recovered_count', 'new_cases_count',
               'new_deaths_count', 'new_recovered_count', 'active_cases_count', 'critical_cases_count']) AS counter,
       unnest(verdicts) IS TRUE AS ok, unnest(numbers) AS value
FROM enriched_windows LEFT JOIN checked_stats USING (stats)
