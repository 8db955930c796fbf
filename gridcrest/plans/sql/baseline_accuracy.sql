SELECT
    respondent, forecast_name,
    count(prediction) AS n_hours,
    avg(100 * abs(prediction - demand_mw) / demand_mw) AS mape,
    avg(prediction - demand_mw) AS bias_mw
FROM (
    SELECT respondent, demand_mw, 'naive' AS forecast_name, pred_naive AS prediction FROM naive_test_hours
    UNION ALL
    SELECT respondent, demand_mw, 'operator', forecast_mw FROM naive_test_hours
)
GROUP BY ALL
