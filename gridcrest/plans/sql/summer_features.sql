SELECT
    respondent, date_local, summer_year, df_peak_mw,
    temp_max_c AS temp_fc_max,
    dow_local >= 6 AS is_weekend,
    (max(date_local) OVER summer - date_local)::INT AS days_left,
    list_sort(
        list(daily_peak_mw) OVER (summer ORDER BY date_local ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        'DESC', 'NULLS LAST'
    )[5] AS s2d_top5_cutoff,
    df_peak_mw - s2d_top5_cutoff AS df_vs_cutoff,
    max(daily_peak_mw) OVER (summer ORDER BY date_local ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS recent_max_7d
FROM daily_mart
WHERE month_local BETWEEN 6 AND 9
WINDOW summer AS (PARTITION BY respondent, summer_year)
