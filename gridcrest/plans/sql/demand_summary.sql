SELECT
    respondent,
    count(*) AS n_rows,
    count(*) - count(demand_mw) AS n_null,
    min(demand_mw) AS min_mw,
    quantile_cont(demand_mw, 0.25) AS q1_mw,
    quantile_cont(demand_mw, 0.5) AS median_mw,
    avg(demand_mw) AS mean_mw,
    quantile_cont(demand_mw, 0.75) AS q3_mw,
    max(demand_mw) AS max_mw
FROM hourly_mart
GROUP BY respondent
