SELECT respondent, date_local, daily_peak_mw, hour_of_peak, df_peak_mw, demand_hours
FROM daily_mart
JOIN (SELECT respondent, date_local, count(demand_mw) AS demand_hours FROM hourly_mart GROUP BY ALL)
    USING (respondent, date_local)
