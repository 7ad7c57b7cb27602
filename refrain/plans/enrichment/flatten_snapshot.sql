SELECT write_id, tweet_hash, tweets, event_time,
       total_cases_count AS "TotalCases", total_deaths_count AS "TotalDeaths",
       total_recovered_count AS "TotalRecovered",
       new_cases_count AS "NewCases", new_deaths_count AS "NewDeaths", new_recovered_count AS "NewRecovered",
       active_cases_count AS "ActiveCases", critical_cases_count AS "Serious,Critical"
FROM enriched_windows JOIN checked_stats USING (stats)
WHERE ok
