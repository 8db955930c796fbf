WITH known AS (
    SELECT *
    FROM dated_versions
    WHERE completed_at_utc < make_date(year(date_local), 11, 1) AND month(date_local) BETWEEN 6 AND 9
    QUALIFY from_newest = min(from_newest) OVER (PARTITION BY respondent, series_type, period_text)
), early AS (
    SELECT
        respondent, date_local,
        max(number) FILTER (series_type = 'D') AS early_peak_mw,
        rank() OVER (PARTITION BY respondent, year(date_local) ORDER BY early_peak_mw DESC NULLS LAST)::INT
            AS early_rank
    FROM known
    WHERE reason IS NULL
    GROUP BY respondent, date_local
)
SELECT
    respondent, date_local,
    year(date_local)::INT AS summer_year,
    early_rank, early_peak_mw,
    peak_rank AS final_rank,
    daily_peak_mw AS final_peak_mw,
    CASE WHEN is_top5 AND early_rank <= 5 THEN 'kept' WHEN is_top5 THEN 'entered' ELSE 'dropped' END AS restatement
FROM early
FULL JOIN summer_labels USING (respondent, date_local)
WHERE (is_top5 OR early_rank <= 5) AND DATE '2026-07-17' > make_date(year(date_local), 9, 30)
