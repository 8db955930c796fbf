SELECT
    summer_year,
    count(*) AS n_rows,
    count(DISTINCT respondent) AS n_respondents,
    min(date_local) AS first_date,
    max(date_local) AS last_date
FROM summer_features
GROUP BY summer_year
