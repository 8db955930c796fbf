SELECT
    respondent,
    (floor(daily_peak_mw / 2000) * 2000)::BIGINT AS bin_mw,
    count(*) AS n_days,
    count(*) FILTER (is_top5) AS top5_days
FROM summer_labels
WHERE is_complete_summer AND daily_peak_mw IS NOT NULL
GROUP BY ALL
