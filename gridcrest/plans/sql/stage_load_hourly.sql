SELECT
    respondent,
    ts_utc + to_hours((series_type = 'DF')::INT) AS ts_utc,
    max(value_mw) FILTER (series_type = 'D') AS demand_mw,
    max(value_mw) FILTER (series_type = 'DF') AS demand_forecast_mw,
    max(value_mw) FILTER (series_type = 'NG') AS net_generation_mw,
    max(value_mw) FILTER (series_type = 'TI') AS total_interchange_mw,
    count(*) AS series_count
FROM stage_load_readings
GROUP BY 1, 2
