"""Data profiling and descriptive statistics for demand, summer coverage and the raw store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridcrest.frames import group_and_aggregate
from gridcrest.functions.literals import literals
from gridcrest.functions.measures import bin_floor

SAMPLE_SIZE = 20_000
BIN_MW = 2_000
MONITORED_PERCENTILES = (25, 50, 75, 90, 95, 99)


def summarize_column(df: DataFrame, column: str, unit: str) -> DataFrame:
    """Compute a column's row count, null count, range, mean and exact interpolated quartiles per respondent.

    Statistics are suffixed with the unit, as in ``q1_<unit>``.
    """
    return group_and_aggregate(
        df,
        ["respondent"],
        "count(*) AS n_rows",
        f"count_if({column} IS NULL) AS n_null",
        f"percentile({column}, array(0, 0.25, 0.5, 0.75, 1)) AS quartiles",
        f"avg({column}) AS mean_{unit}",
    ).selectExpr(
        "respondent",
        "n_rows",
        "n_null",
        f"quartiles[0] AS min_{unit}",
        f"quartiles[1] AS q1_{unit}",
        f"quartiles[2] AS median_{unit}",
        f"mean_{unit}",
        f"quartiles[3] AS q3_{unit}",
        f"quartiles[4] AS max_{unit}",
    )


def compute_hourly_profile(hourly: DataFrame) -> DataFrame:
    """Compute mean demand per respondent and local hour of day."""
    return group_and_aggregate(
        hourly,
        ["respondent", "hr_local"],
        "count(demand_mw) AS n_hours",
        "avg(demand_mw) AS avg_mw",
    )


def sample_temperature_hours(
    hourly: DataFrame, seed: int, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Sample each respondent's hours with a non-null temperature, uniformly and without replacement.

    Rows with the lowest hashes are selected, so the sample is deterministic for a given seed regardless of
    partitioning. Hashes do not compress, so they are computed after the shuffle.
    """
    hash_window = (
        f"PARTITION BY respondent ORDER BY xxhash64({seed}, respondent, ts_utc), ts_utc"
    )
    hours = hourly.filter("temp_composite_c IS NOT NULL").select(
        "respondent", "ts_utc", "temp_composite_c", "demand_mw"
    )
    ranked = hours.repartition("respondent").selectExpr(
        "*", f"row_number() OVER ({hash_window}) AS draw_no"
    )
    return ranked.filter(f"draw_no <= {sample_size}").drop("draw_no")


def approx_demand_quantiles(
    hourly: DataFrame,
    percentiles: Sequence[int] = MONITORED_PERCENTILES,
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate yearly demand quantiles with a mergeable sketch, to a relative rank error of ``1 / accuracy``."""
    fractions = literals(pct / 100 for pct in percentiles)
    yearly_quantiles = group_and_aggregate(
        hourly.filter("demand_mw IS NOT NULL"),
        ["respondent", "year(date_local) AS year_local"],
        "count(*) AS n_hours",
        f"percentile_approx(demand_mw, array({fractions}), {accuracy}) AS quantiles",
    )
    return yearly_quantiles.selectExpr(
        "*",
        f"inline(arrays_zip(array({literals(percentiles)}), quantiles)) AS (pct, demand_mw)",
    ).select("respondent", "year_local", "pct", "n_hours", "demand_mw")


def approx_landed_profile(landed: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Estimate distinct period and run counts per respondent and series, without shuffling the raw rows.

    Theta sketches are exact up to ``2 ** log2_entries`` values; the default has a standard error of 0.8% beyond that.
    """

    def build_approx_distinct_expr(column: str) -> str:
        # Hash first because the sketch ignores empty strings.
        return f"theta_sketch_estimate(theta_sketch_agg(xxhash64({column}), {log2_entries}))"

    return group_and_aggregate(
        landed,
        ["respondent", "series_type"],
        "count(*) AS n_rows",
        f"{build_approx_distinct_expr('period_text')} AS approx_periods",
        f"{build_approx_distinct_expr('run_id')} AS approx_runs",
    ).selectExpr("*", "n_rows / approx_periods AS versions_per_period")


def summarize_seasons(labels: DataFrame) -> DataFrame:
    """Summarize data coverage and completeness per respondent and summer."""
    return group_and_aggregate(
        labels,
        ["respondent", "summer_year", "is_complete_summer"],
        "count(*) AS n_days",
        "count_if(is_top5) AS top5_days",
        "count_if(daily_peak_mw IS NULL) AS null_peak_days",
        "min(date_local) AS first_date",
        "max(date_local) AS last_date",
    ).selectExpr(
        "*",
        "count_if(is_complete_summer) OVER (PARTITION BY respondent) AS complete_summers",
    )


def compute_peak_histogram(labels: DataFrame, bin_width: int = BIN_MW) -> DataFrame:
    """Bin the daily peaks of completed summers, counting all days and peak days per bin."""
    return group_and_aggregate(
        labels.filter("is_complete_summer AND daily_peak_mw IS NOT NULL"),
        ["respondent", f"{bin_floor('daily_peak_mw', bin_width)} AS bin_mw"],
        "count(*) AS n_days",
        "count_if(is_top5) AS top5_days",
    )
