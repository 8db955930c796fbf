SELECT
    year(date_local)::INT AS summer_year,
    rank() OVER (PARTITION BY year(date_local) ORDER BY total DESC)::INT AS peak_rank,
    date_local,
    ts_utc,
    total::DOUBLE AS system_mw,
    n_respondents
FROM (
    SELECT date_local, ts_utc, sum(demand_mw::VARCHAR::DECIMAL(24, 12)) AS total, count(*) AS n_respondents
    FROM hourly_mart
    WHERE month_local BETWEEN 6 AND 9 AND demand_mw IS NOT NULL
    GROUP BY date_local, ts_utc
    QUALIFY row_number() OVER (PARTITION BY date_local ORDER BY total DESC, ts_utc) = 1
)
QUALIFY peak_rank <= 5
