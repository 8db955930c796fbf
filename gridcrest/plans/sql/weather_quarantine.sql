SELECT station, source_id, date_text, temperature_text, ts_utc, temp_c, reason
FROM judged_observations
WHERE reason IS NOT NULL
