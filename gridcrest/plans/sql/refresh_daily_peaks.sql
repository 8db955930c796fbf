WITH known AS (
    SELECT *
    FROM dated_versions
    WHERE run_loaded_at_utc < TIMESTAMP '2026-01-01 00:00:00'
    QUALIFY from_newest = min(from_newest) OVER (PARTITION BY respondent, series_type, period_text)
), earlier AS (
    SELECT
        respondent, date_local,
        count(*) AS old_readings,
        max(number) FILTER (series_type = 'D') AS old_peak_mw,
        first(hour(ts_local) ORDER BY number DESC, ts_utc) FILTER (series_type = 'D') AS old_hour,
        max(number) FILTER (series_type = 'DF') AS old_forecast_mw
    FROM known
    WHERE reason IS NULL
    GROUP BY ALL
)
SELECT
    respondent, date_local,
    CASE WHEN old_readings IS NULL THEN 'insert' WHEN summer_year IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    old_peak_mw, daily_peak_mw, hour_of_peak, df_peak_mw
FROM earlier
FULL JOIN daily_mart USING (respondent, date_local)
WHERE change_type != 'update'
    OR old_peak_mw IS DISTINCT FROM daily_peak_mw
    OR old_hour IS DISTINCT FROM hour_of_peak
    OR old_forecast_mw IS DISTINCT FROM df_peak_mw
