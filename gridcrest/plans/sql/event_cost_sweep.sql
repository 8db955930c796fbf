WITH records AS (
    SELECT respondent, sum(caught) / (5 * count(*)) AS hit_rate, median(alarms) AS typical_alarms
    FROM rule_backtest
    GROUP BY respondent
), nets AS (
    SELECT
        respondent, swept_cost::INT AS swept_cost, curtailable_mw,
        curtailable_mw * (329.17 * 365 * hit_rate * coalesce(capture_share, 0.85) - typical_alarms * swept_cost) AS net
    FROM (SELECT *, unnest(range(0, 10001, 1000)) AS swept_cost FROM curtail_sites)
    JOIN records USING (respondent)
    WHERE curtailable_mw > 0
)
SELECT
    respondent, swept_cost,
    count(*) AS n_sites,
    sum(net) AS net_savings,
    count(*) FILTER (net > 0) AS paying_sites,
    coalesce(sum(curtailable_mw) FILTER (net > 0), 0) AS paying_mw
FROM nets
GROUP BY ALL
