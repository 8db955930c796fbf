SELECT
    respondent,
    date_local,
    year(date_local)::INT AS summer_year,
    month_local,
    dow_local,
    max(demand_mw) AS daily_peak_mw,
    first(hr_local ORDER BY demand_mw DESC, ts_utc) FILTER (demand_mw IS NOT NULL) AS hour_of_peak,
    max(forecast_mw) AS df_peak_mw,
    max(temp_composite_c) AS temp_max_c,
    avg(temp_composite_c) AS temp_mean_c
FROM hourly_mart
GROUP BY ALL
