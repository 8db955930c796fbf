SELECT *, row_number() OVER (PARTITION BY respondent ORDER BY round(mape, 10), shift_hours) = 1 AS is_best
FROM (
    SELECT
        forecast.respondent, shift_hours,
        count(*) AS n_pairs,
        avg(100 * abs(forecast.value_mw - demand.value_mw) / demand.value_mw) AS mape
    FROM (SELECT *, unnest([-1, 0, 1]) AS shift_hours FROM stage_load_readings WHERE series_type = 'DF') AS forecast
    JOIN stage_load_readings AS demand
        ON demand.respondent = forecast.respondent AND demand.ts_utc = forecast.ts_utc + to_hours(shift_hours)
    WHERE demand.series_type = 'D'
    GROUP BY ALL
)
