WITH pairs AS (
    SELECT lag_hours, this.event_count, earlier.cases_added
    FROM (SELECT *, unnest(range(-6, 7)) AS lag_hours FROM hourly_volume) AS this
    JOIN hourly_volume AS earlier ON earlier.hour_start = this.hour_start - to_hours(lag_hours)
    WHERE earlier.cases_added IS NOT NULL)
SELECT lag_hours::INTEGER AS lag_hours, count(cases_added) AS pair_count,
       CASE WHEN count(DISTINCT event_count) > 1 AND count(DISTINCT cases_added) > 1
            THEN corr(event_count, cases_added) END AS correlation
FROM range(-6, 7) AS lags(lag_hours) LEFT JOIN pairs USING (lag_hours)
GROUP BY lag_hours
