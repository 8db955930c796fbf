SELECT respondent, hr_local, count(demand_mw) AS n_hours, avg(demand_mw) AS avg_mw
FROM hourly_mart
GROUP BY ALL
