SELECT
    respondent, date_local, df_peak_mw, s2d_top5_cutoff, floor_mw,
    greatest(s2d_top5_cutoff, floor_mw) AS bar_mw,
    coalesce(df_peak_mw >= bar_mw - 1000, false) AS alarm
FROM summer_features
JOIN summer_labels USING (respondent, date_local)
LEFT JOIN (SELECT DISTINCT respondent, floor_mw FROM rule_alarms) USING (respondent)
WHERE NOT is_complete_summer
