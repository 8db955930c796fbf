SELECT
    respondent, date_local,
    count(ts_utc) AS n_rows,
    count(demand_mw) AS demand_hours,
    ((
        epoch(timezone('America/New_York', (date_local + 1)::TIMESTAMP))
        - epoch(timezone('America/New_York', date_local::TIMESTAMP))
    ) / 3600)::INT AS clock_hours
FROM (
    SELECT respondent, first_date + unnest(range(1, last_date - first_date))::INT AS date_local
    FROM (SELECT respondent, min(date_local) AS first_date, max(date_local) AS last_date FROM hourly_mart GROUP BY ALL)
)
LEFT JOIN hourly_mart USING (respondent, date_local)
GROUP BY respondent, date_local
HAVING n_rows NOT IN (23, 24, 25)
