SELECT
    respondent, mismatched_series, valid_rows, quarantined_rows, duplicate_keys,
    quarantined_rows / nullif(valid_rows + quarantined_rows, 0) AS quarantine_rate,
    bad_series_hours,
    coalesce(mismatched_series = 0 AND duplicate_keys = 0 AND bad_series_hours = 0 AND quarantine_rate < 0.005, false)
        AS passed
FROM (
    SELECT
        code AS respondent,
        (
            SELECT count(*) FROM reconcile_counts JOIN load_runs USING (run_id)
            WHERE respondent = code AND verdict IN ('short', 'surplus')
        ) AS mismatched_series,
        (SELECT count(*) FROM stage_load_readings WHERE respondent = code) AS valid_rows,
        (SELECT count(*) FROM stage_load_quarantine WHERE respondent = code) AS quarantined_rows,
        (
            SELECT count(*)
            FROM (
                SELECT respondent FROM stage_load_readings GROUP BY respondent, series_type, ts_utc HAVING count(*) > 1
            )
            WHERE respondent = code
        ) AS duplicate_keys,
        (SELECT count(*) FROM stage_load_hourly WHERE respondent = code AND series_count NOT BETWEEN 1 AND 4)
            AS bad_series_hours
    FROM (SELECT DISTINCT respondent AS code FROM load_runs)
)
