SELECT
    respondent, summer_year, is_complete_summer,
    count(*) AS n_days,
    count(*) FILTER (is_top5) AS top5_days,
    count(*) - count(daily_peak_mw) AS null_peak_days,
    min(date_local) AS first_date,
    max(date_local) AS last_date,
    sum(is_complete_summer::INT) OVER (PARTITION BY respondent)::BIGINT AS complete_summers
FROM summer_labels
GROUP BY respondent, summer_year, is_complete_summer
