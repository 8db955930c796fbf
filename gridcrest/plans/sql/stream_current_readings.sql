SELECT respondent, series_type, period_text, run_id, if(reason IS NULL, number, NULL) AS value_mw, reason
FROM load_versions
WHERE from_newest = 1
