SELECT
    respondent,
    row_number() OVER (PARTITION BY respondent ORDER BY round(mape, 10) DESC, month_local, hr_local, daytype)::INT
        AS regime_rank,
    month_local, hr_local, daytype, mape, bias_mw, n_hours
FROM error_regimes
WHERE n_hours >= 100
QUALIFY regime_rank <= 12
