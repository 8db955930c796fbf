SELECT respondent, ts_utc, value_mw, 'api' AS value_source, NULL::VARCHAR AS patched_reason
FROM stage_load_readings
WHERE series_type = 'D'
UNION ALL
SELECT respondent, ts_utc, adjusted_demand_mw, 'bulk_adjusted', reason
FROM load_versions
JOIN (
    SELECT DISTINCT ON (respondent, ts_utc) respondent, ts_utc, adjusted_demand_mw
    FROM bulk_demand
    ORDER BY published_at_utc DESC, adjusted_demand_mw DESC NULLS LAST
) USING (respondent, ts_utc)
WHERE series_type = 'D' AND from_newest = 1 AND reason IS NOT NULL AND adjusted_demand_mw BETWEEN 20000 AND 175000
