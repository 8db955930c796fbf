SELECT
    respondent, weekends, buffer_mw, summer_year,
    count(*) FILTER (is_top5) AS peak_days,
    count(*) FILTER (raised AND is_top5) AS caught,
    count(*) FILTER (raised) AS alarms
FROM (
    SELECT *, df_peak_mw >= bar_mw - buffer_mw AND (weekends OR isodow(date_local) < 6) AS raised
    FROM (
        SELECT *, unnest([0, 1000, 2000, 3000, 5000, 8000]) AS buffer_mw
        FROM (SELECT *, unnest([true, false]) AS weekends FROM rule_alarms)
    )
)
GROUP BY ALL
