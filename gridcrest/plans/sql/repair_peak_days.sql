WITH lost AS (
    SELECT
        respondent,
        timezone('America/New_York', timezone('UTC', ts_utc))::DATE AS date_local,
        count(*) AS lost,
        count(value_mw) AS patched,
        max(value_mw) AS patch_mw
    FROM load_versions
    LEFT JOIN patch_from_bulk USING (respondent, ts_utc)
    WHERE series_type = 'D' AND from_newest = 1 AND reason <> 'invalid_period' AND month(date_local) BETWEEN 6 AND 9
    GROUP BY ALL
), views AS (
    SELECT
        respondent,
        date_local,
        coalesce(lost, 0) AS lost_hours,
        coalesce(patched, 0) AS patched_hours,
        lost_hours > patched_hours AS is_lower_bound,
        daily_peak_mw AS old_peak_mw,
        peak_rank AS old_rank,
        coalesce(is_top5, false) AS old_top5,
        greatest(daily_peak_mw, patch_mw) AS new_peak_mw,
        CASE WHEN peak_rank IS NOT NULL OR patched > 0 THEN
            rank() OVER (PARTITION BY respondent, year(date_local) ORDER BY new_peak_mw DESC NULLS LAST)::INT
        END AS new_rank
    FROM summer_labels
    FULL JOIN lost USING (respondent, date_local)
)
SELECT *, coalesce(new_rank <= 5, false) AS new_top5 FROM views WHERE lost_hours > 0 OR old_top5 <> new_top5
