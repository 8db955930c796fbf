SELECT
    respondent, date_local,
    round(features.df_peak_mw) AS df_peak,
    round(s2d_top5_cutoff) AS cutoff,
    round(daily_peak_mw) AS actual_peak
FROM summer_features AS features
JOIN daily_mart USING (respondent, date_local)
WHERE date_local BETWEEN DATE '2022-07-15' AND DATE '2022-08-05'
