-- The test statistics of naive_dm_test, from every autocovariance in turn. DuckDB cannot give their p-values.
WITH gaps AS (
    SELECT
        respondent, slice_name, loss_power,
        pow(abs(demand_mw - pred_naive), loss_power) - pow(abs(demand_mw - forecast_mw), loss_power) AS gap,
        avg(gap) OVER test AS mean_gap,
        count(*) OVER test AS n,
        row_number() OVER (test ORDER BY ts_utc) AS place
    FROM naive_test_hours
    JOIN (VALUES ('year', 2, 1, 12), ('jul_aug', 2, 7, 8), ('jul_aug', 1, 7, 8), ('apr_may', 2, 4, 5))
        AS tests (slice_name, loss_power, first_month, last_month) ON month_local BETWEEN first_month AND last_month
    WHERE forecast_mw IS NOT NULL
    WINDOW test AS (PARTITION BY respondent, slice_name, loss_power)
), products AS (
    SELECT later.*, k, (later.gap - later.mean_gap) * (earlier.gap - earlier.mean_gap) / later.n / later.n AS share
    FROM gaps AS later
    JOIN (SELECT * REPLACE (place + k AS place) FROM (SELECT *, unnest(range(24)) AS k FROM gaps)) AS earlier
        USING (respondent, slice_name, loss_power, place)
), variances AS (
    SELECT
        respondent, slice_name, loss_power, n,
        any_value(mean_gap) AS mean_gap,
        sum(share) FILTER (k = 0) AS short_run,
        sum(if(k = 0, 1, 2) * share) AS long_run
    FROM products
    GROUP BY ALL
)
SELECT
    respondent, slice_name, loss_power,
    n AS n_hours,
    if(long_run > 0, 24, 1) AS horizon,
    mean_gap / sqrt(if(long_run > 0, long_run, nullif(short_run, 0)))
        * sqrt((n + 1 - 2 * horizon + horizon * (horizon - 1) / n) / n) AS dm_stat
FROM variances
WHERE n > 24
