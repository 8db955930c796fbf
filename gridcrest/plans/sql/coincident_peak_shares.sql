SELECT
    respondent,
    summer_year,
    DATE '2026-07-17' > make_date(summer_year, 9, 30) AS is_complete_summer,
    peak_hours,
    system_mw,
    reported_hours,
    at_peaks_mw / len(peak_hours) AS contribution_mw,
    contribution_mw / system_mw AS share,
    own_peak_mw,
    contribution_mw * 329.17 * 365 AS capacity_charge
FROM (
    SELECT
        respondent,
        year(hours.date_local)::INT AS summer_year,
        count(peak_rank) AS reported_hours,
        coalesce(sum(demand_mw) FILTER (peak_rank IS NOT NULL), 0) AS at_peaks_mw,
        max(demand_mw) AS own_peak_mw
    FROM hourly_mart AS hours
    LEFT JOIN system_peak_hours USING (ts_utc)
    WHERE month_local BETWEEN 6 AND 9 AND demand_mw IS NOT NULL
    GROUP BY 1, 2
)
JOIN (
    SELECT summer_year, list(ts_utc ORDER BY ts_utc) AS peak_hours, avg(system_mw) AS system_mw
    FROM system_peak_hours
    GROUP BY summer_year
) USING (summer_year)
