SELECT
    run_id, series_type,
    downloaded_rows AS declared_rows,
    coalesce(n_rows, 0) AS loaded_rows,
    coalesce(n_periods, 0) AS distinct_periods,
    first_period, last_period,
    coalesce(files, []) AS page_files,
    coalesce(['short', 'ok', 'surplus'][sign(loaded_rows - declared_rows) + 2], 'undeclared') AS verdict
FROM (SELECT DISTINCT run_id, series_type, downloaded_rows FROM load_series_runs)
FULL JOIN (
    SELECT
        run_id, series_type,
        count(*) AS n_rows,
        count(DISTINCT period_text) AS n_periods,
        min(period_text) AS first_period,
        max(period_text) AS last_period,
        list_sort(list(DISTINCT source_file)) AS files
    FROM load_landed
    GROUP BY ALL
) USING (run_id, series_type)
