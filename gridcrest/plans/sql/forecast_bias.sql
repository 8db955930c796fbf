SELECT
    respondent,
    count(*) AS n_hours,
    avg(100 * abs(forecast_mw - demand_mw) / demand_mw) AS mape,
    avg(forecast_mw - demand_mw) AS bias_mw
FROM hourly_mart
WHERE demand_mw IS NOT NULL AND forecast_mw IS NOT NULL
GROUP BY ALL
