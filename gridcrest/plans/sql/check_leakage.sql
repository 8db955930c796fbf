SELECT
    respondent, summer_year,
    count(*) AS n_days,
    count(cutoff) AS defined_days,
    count(*) FILTER (cutoff > previous) AS n_rises,
    count(previous) FILTER (cutoff IS NULL OR cutoff < previous) AS n_falls,
    count(*) FILTER (cutoff > previous AND (previous_peak IS NULL OR previous_peak <= previous)) AS n_unexplained,
    n_falls + n_unexplained = 0 AS passed
FROM (
    SELECT
        respondent, summer_year,
        s2d_top5_cutoff AS cutoff,
        lag(s2d_top5_cutoff) OVER by_date AS previous,
        lag(daily_peak_mw) OVER by_date AS previous_peak
    FROM summer_features
    JOIN daily_mart USING (respondent, date_local, summer_year)
    WINDOW by_date AS (PARTITION BY respondent, summer_year ORDER BY date_local)
)
GROUP BY respondent, summer_year
