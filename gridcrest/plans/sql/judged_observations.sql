-- The readings of known stations, parsed, with the reason to reject them if there is one.
SELECT
    *,
    CASE
        WHEN ts_utc IS NULL THEN 'invalid_timestamp'
        WHEN measured AND temp_c IS NULL THEN 'unparseable_temp'
        WHEN temp_c NOT BETWEEN -40 AND 50 THEN 'implausible_temp'
    END AS reason
FROM (
    SELECT
        station, area, source_id, date_text, temperature_text,
        CASE WHEN date_text >= '0001'
            AND regexp_full_match(date_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_strptime(date_text, '%Y-%m-%dT%H:%M:%S') END AS ts_utc,
        coalesce(trim(temperature_text, ' '), '') NOT IN ('', '-9999', '-9999.0') AS measured,
        CASE WHEN measured AND regexp_full_match(temperature_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(temperature_text, ' ') AS DOUBLE) END AS number,
        CASE WHEN isfinite(number) THEN number END AS temp_c
    FROM weather_obs
    JOIN weather_stations USING (source_id)
)
