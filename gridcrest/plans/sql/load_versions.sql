-- Every distinct row of a complete run, judged, and numbered from the newest and from the oldest version.
SELECT
    *,
    CASE
        WHEN ts_utc IS NULL THEN 'invalid_period'
        WHEN value_text IS NULL THEN 'missing_value'
        WHEN number IS NULL OR NOT isfinite(number) THEN 'invalid_value'
        WHEN series_type IN ('D', 'DF') AND number NOT BETWEEN 20000 AND 175000 THEN 'implausible_magnitude'
    END AS reason,
    row_number() OVER (period ORDER BY completed_at_utc DESC NULLS LAST, run_id DESC) AS from_newest,
    row_number() OVER (period ORDER BY completed_at_utc NULLS FIRST, run_id) AS from_oldest
FROM (
    SELECT
        landed.*,
        runs.completed_at_utc,
        runs.loaded_at_utc AS run_loaded_at_utc,
        CASE WHEN regexp_full_match(period_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])') AND period_text >= '0001'
            THEN try_strptime(period_text, '%Y-%m-%dT%H') END AS ts_utc,
        CASE WHEN regexp_full_match(value_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(value_text, ' ') AS DOUBLE) END AS number
    FROM (SELECT DISTINCT * FROM load_landed) AS landed
    JOIN load_runs AS runs USING (run_id)
    WHERE runs.status = 'complete'
)
WINDOW period AS (PARTITION BY respondent, series_type, period_text)
