SELECT
    hours.respondent,
    hours.ts_utc,
    demand_mw,
    demand_forecast_mw AS forecast_mw,
    temp_composite_c,
    timezone('America/New_York', timezone('UTC', hours.ts_utc)) AS ts_local,
    hour(ts_local)::INT AS hr_local,
    isodow(ts_local)::INT AS dow_local,
    month(ts_local)::INT AS month_local,
    ts_local::DATE AS date_local
FROM stage_load_hourly AS hours
LEFT JOIN respondents USING (respondent)
LEFT JOIN stage_weather_composite AS weather ON weather.area = respondents.area AND weather.ts_utc = hours.ts_utc
