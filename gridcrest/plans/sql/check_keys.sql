SELECT
    table_name,
    coalesce(code, '') AS owner,
    sum(copies)::BIGINT AS n_rows,
    coalesce(sum(copies) FILTER (null_key), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (NOT null_key AND copies > 1) AS repeated_keys,
    coalesce(sum(copies - 1) FILTER (NOT null_key), 0)::BIGINT AS surplus_rows,
    count(*) FILTER (NOT null_key AND variants > 1) AS conflicting_keys
FROM (
    SELECT 'load_landed', respondent, run_id || series_type || period_text IS NULL, count(*), count(DISTINCT landed)
    FROM load_landed AS landed
    GROUP BY respondent, run_id, series_type, period_text
    UNION ALL
    SELECT 'weather_obs', source_id, source_id || date_text IS NULL, count(*), count(DISTINCT observed)
    FROM weather_obs AS observed
    GROUP BY source_id, date_text
    UNION ALL
    SELECT 'bulk_demand', respondent, respondent IS NULL OR ts_utc IS NULL, count(*), count(DISTINCT bulk)
    FROM bulk_demand AS bulk
    GROUP BY respondent, ts_utc, published_at_utc
) AS keys (table_name, code, null_key, copies, variants)
GROUP BY ALL
