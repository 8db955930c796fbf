SELECT
    respondent, date_local, summer_year, daily_peak_mw,
    rank() OVER (PARTITION BY respondent, summer_year ORDER BY daily_peak_mw DESC NULLS LAST)::INT AS peak_rank,
    peak_rank <= 5 AS is_top5,
    DATE '2026-07-17' > make_date(summer_year, 9, 30) AS is_complete_summer
FROM daily_mart
WHERE month_local BETWEEN 6 AND 9
