SELECT
    respondent, series_type,
    sum(versions)::BIGINT AS n_versions,
    count(*) AS n_periods,
    count(*) FILTER (newest != oldest) AS revised_periods,
    avg(abs(newest - oldest)) FILTER (newest != oldest) AS mean_abs_revision_mw,
    max(abs(newest - oldest)) FILTER (newest != oldest) AS max_abs_revision_mw,
    count(*) FILTER (newest IS NULL AND any_valid) AS hidden_periods
FROM (
    SELECT
        respondent, series_type, period_text,
        count(*) AS versions,
        max(number) FILTER (from_newest = 1 AND reason IS NULL) AS newest,
        max(number) FILTER (from_oldest = 1 AND reason IS NULL) AS oldest,
        bool_or(reason IS NULL) AS any_valid
    FROM load_versions
    GROUP BY ALL
)
GROUP BY ALL
