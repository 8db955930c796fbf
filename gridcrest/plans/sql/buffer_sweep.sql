SELECT
    respondent, weekends, buffer_mw,
    sum(peak_days)::BIGINT AS peak_days,
    sum(caught)::BIGINT AS total_caught,
    median(alarms) AS med_alarms,
    max(alarms) AS max_alarms
FROM buffer_scores
GROUP BY ALL
