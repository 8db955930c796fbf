-- The versions, each with the local time of the hour that it describes.
SELECT
    *,
    timezone('America/New_York', timezone('UTC', ts_utc + to_hours((series_type = 'DF')::INT))) AS ts_local,
    ts_local::DATE AS date_local
FROM load_versions
