WITH usable AS (
    SELECT *
    FROM summer_features
    JOIN summer_labels USING (respondent, date_local, summer_year)
    WHERE is_complete_summer AND recent_max_7d + df_peak_mw + temp_fc_max IS NOT NULL
), floors AS (
    SELECT respondent, fold_year, quantile_cont(df_peak_mw, 0.75) AS floor_mw
    FROM usable
    JOIN (SELECT DISTINCT respondent, summer_year AS fold_year FROM usable) USING (respondent)
    WHERE summer_year != fold_year
    GROUP BY ALL
)
SELECT
    respondent, fold_year, date_local,
    summer_year = fold_year AS is_test,
    is_top5, floor_mw,
    coalesce(s2d_top5_cutoff, floor_mw) AS cutoff_mw,
    df_peak_mw - cutoff_mw AS df_vs_cutoff,
    temp_fc_max, days_left, recent_max_7d, is_weekend
FROM usable
JOIN floors USING (respondent)
