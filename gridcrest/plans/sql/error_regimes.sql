SELECT
    respondent, month_local, hr_local,
    if(dow_local >= 6, 'weekend', 'weekday') AS daytype,
    avg(100 * abs(forecast_mw - demand_mw) / demand_mw) AS mape,
    avg(forecast_mw - demand_mw) AS bias_mw,
    count(*) AS n_hours
FROM hourly_mart
WHERE demand_mw IS NOT NULL AND forecast_mw IS NOT NULL
GROUP BY ALL
