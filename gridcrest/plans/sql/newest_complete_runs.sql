SELECT
    feed,
    parts[1] AS owner,
    max(parts[2]) FILTER (is_complete) AS run_folder,
    count(*) FILTER (is_complete) AS complete_runs
FROM (
    SELECT *, parts[3:] = ['run_manifest.json'] AND (document ->> '$.status') = 'complete' AS is_complete
    FROM landed_files
)
GROUP BY ALL
