SELECT
    respondent, series_type, ts_utc, number AS value_mw, respondent_name, series_name, value_units,
    run_id AS source_run_id, source_file, loaded_at_utc
FROM load_versions
WHERE from_newest = 1 AND reason IS NULL
