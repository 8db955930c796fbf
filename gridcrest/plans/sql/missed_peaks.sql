SELECT respondent, date_local, is_weekend, features.df_peak_mw, s2d_top5_cutoff, bar_mw, alarm AS caught_with_weekends
FROM rule_alarms
JOIN summer_features AS features USING (respondent, date_local)
WHERE is_top5 AND NOT (alarm AND NOT is_weekend)
