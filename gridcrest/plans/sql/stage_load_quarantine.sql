SELECT
    respondent, series_type, period_text, value_text, reason, run_id, source_file, source_page, source_offset,
    loaded_at_utc
FROM load_versions
WHERE from_newest = 1 AND reason IS NOT NULL
