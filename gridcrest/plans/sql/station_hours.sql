SELECT station, hour_utc AS ts_utc, observed_at_utc, temp_c
FROM (
    SELECT station, date_trunc('hour', ts_utc + INTERVAL 30 MINUTE) AS hour_utc, ts_utc AS observed_at_utc, temp_c
    FROM judged_observations
    WHERE reason IS NULL AND temp_c IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY station, hour_utc ORDER BY abs(epoch(observed_at_utc) - epoch(hour_utc)), observed_at_utc, temp_c
) = 1
