SELECT hours.respondent, hours.ts_utc, hours.demand_mw, hours.forecast_mw, earlier.demand_mw AS pred_naive
FROM hourly_mart AS hours
LEFT JOIN hourly_mart AS earlier
    ON earlier.respondent = hours.respondent AND earlier.ts_utc = hours.ts_utc - INTERVAL 168 HOUR
