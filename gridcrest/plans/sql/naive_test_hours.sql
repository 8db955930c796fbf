-- The hours of the test year that have a demand and a week-ago forecast.
SELECT naive.*, month_local
FROM seasonal_naive AS naive
JOIN hourly_mart USING (respondent, ts_utc)
WHERE year(date_local) = 2023 AND naive.demand_mw IS NOT NULL AND pred_naive IS NOT NULL
