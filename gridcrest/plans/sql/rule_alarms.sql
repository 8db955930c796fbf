SELECT
    respondent, date_local, summer_year, df_peak_mw,
    quantile_cont(df_peak_mw, 0.75) OVER (PARTITION BY respondent) AS floor_mw,
    greatest(s2d_top5_cutoff, floor_mw) AS bar_mw,
    coalesce(df_peak_mw >= bar_mw - 1000, false) AS alarm,
    is_top5
FROM summer_features
JOIN summer_labels USING (respondent, date_local, summer_year)
WHERE is_complete_summer
