SELECT
    respondent, summer_year,
    count(*) FILTER (is_top5) AS peak_days,
    count(*) FILTER (alarm AND is_top5) AS caught,
    count(*) FILTER (alarm) AS alarms
FROM rule_alarms
GROUP BY ALL
