WITH peaks AS (
    SELECT *, quantile_cont(daily_peak_mw, 0.9) OVER (PARTITION BY respondent) AS u
    FROM summer_labels
    WHERE is_complete_summer AND daily_peak_mw IS NOT NULL
), islands AS (
    SELECT *, sum((daily_peak_mw <= u)::INT) OVER (PARTITION BY respondent ORDER BY date_local) AS calm_days_before
    FROM peaks
)
SELECT
    respondent,
    row_number() OVER (PARTITION BY respondent ORDER BY calm_days_before)::INT AS cluster_no,
    u,
    min(date_local) AS first_date,
    max(date_local) AS last_date,
    count(*) AS n_days,
    max(daily_peak_mw) AS peak_mw
FROM islands
WHERE daily_peak_mw > u
GROUP BY respondent, u, calm_days_before
