SELECT
    respondent, date_local, summer_year, labels.daily_peak_mw, is_top5, hour_of_peak,
    make_date(2000, month(date_local), day(date_local)) AS axis_date
FROM summer_labels AS labels
JOIN daily_mart USING (respondent, date_local, summer_year)
WHERE is_complete_summer
