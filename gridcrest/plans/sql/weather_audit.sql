SELECT
    area,
    count(*) FILTER (reason IS NULL) AS observation_rows,
    count(reason) AS quarantine_rows,
    count(DISTINCT station) FILTER (reason IS NULL) AS station_count,
    min(ts_utc) FILTER (reason IS NULL) AS first_ts_utc,
    max(ts_utc) FILTER (reason IS NULL) AS last_ts_utc,
    count(*) FILTER (reason IS NULL AND occurrence = 2) AS repeated_readings
FROM (SELECT *, row_number() OVER (PARTITION BY station, ts_utc, reason) AS occurrence FROM judged_observations)
GROUP BY area
