"""Analytical marts: hourly load in local time, daily peaks, and each summer's peak-day labels."""

from datetime import date

from pyspark.sql import DataFrame

from gridcrest.frames import group_and_aggregate, pack_hours, unpack_hours
from gridcrest.functions import calendar
from gridcrest.operators.load import align_series

# Number of top demand days per summer that determine the next year's capacity charge.
PEAK_DAYS = 5

SUMMER_WINDOW = "PARTITION BY respondent, summer_year"

HOURLY_COLUMNS = (
    "respondent",
    "ts_utc",
    "demand_mw",
    "forecast_mw",
    "temp_composite_c",
    "ts_local",
    "hr_local",
    "dow_local",
    "month_local",
    "date_local",
)
LABEL_COLUMNS = (
    "respondent",
    "date_local",
    "summer_year",
    "daily_peak_mw",
    "peak_rank",
    "is_top5",
    "is_complete_summer",
)

# Encode demand and hour as one integer, because ordering by a struct would force a sort-based aggregation.
# A resolution of 2^-38 MW distinguishes any two doubles above 16,384. Ties go to the lowest local hour, which is the
# earliest because local hours never decrease within a date.
_PEAK_HOUR_SORT_KEY = f"""IF(abs(demand_mw) >= {2**20}, raise_error('A demand exceeds a million MW.'),
    floor(demand_mw * {2**38}D) * 32 + (31 - hr_local))"""
_PEAK_AGGREGATES = (
    "max(demand_mw) AS daily_peak_mw",
    f"max_by(hr_local, {_PEAK_HOUR_SORT_KEY}) AS hour_of_peak",
    "max(forecast_mw) AS df_peak_mw",
)


def with_local_time(load: DataFrame, time_zone: str = calendar.LOCAL_ZONE) -> DataFrame:
    """Add local time columns to aligned load. The result serves as the hourly mart when weather is not needed."""
    localized = load.withColumnRenamed("demand_forecast_mw", "forecast_mw").selectExpr(
        "*", f"{calendar.local_time('ts_utc', time_zone)} AS ts_local"
    )
    return localized.selectExpr(
        "*", "hour(ts_local) AS hr_local", "CAST(ts_local AS DATE) AS date_local"
    ).selectExpr(
        "*",
        f"{calendar.iso_weekday('date_local')} AS dow_local",
        "month(date_local) AS month_local",
    )


def hourly_mart(
    load: DataFrame,
    composite: DataFrame,
    respondents: DataFrame,
    time_zone: str = calendar.LOCAL_ZONE,
) -> DataFrame:
    """Enrich hourly load with local time columns and, where available, the temperature of the respondent's area.

    ``load`` and ``composite`` have one row per hour, unless ``load`` comes from ``pivot_packed_days``. They are joined
    as packed days to avoid shuffling hourly rows. Days are sorted within partitions, so a writer that sorts by hour
    only has to merge presorted runs.
    """
    series_columns = "demand_mw", "demand_forecast_mw"
    if "hours" in load.columns:
        days = load.select("respondent", "ts_utc", "hours", *series_columns)
    else:
        days = pack_hours(
            load.select("respondent", "ts_utc", *series_columns), *series_columns
        )
    temperatures = pack_hours(
        composite.select("area", "ts_utc", "temp_composite_c"), "temp_composite_c"
    )
    with_area = days.join(
        respondents.select("respondent", "area"), "respondent", "left"
    )
    joined = with_area.join(temperatures.drop("hours"), ["area", "ts_utc"], "left")
    joined = joined.sortWithinPartitions("respondent", "ts_utc")
    return with_local_time(
        unpack_hours(joined, *series_columns, "temp_composite_c"), time_zone
    ).selectExpr(*HOURLY_COLUMNS)


def _aggregate_by_day(hourly: DataFrame, *agg_exprs: str) -> DataFrame:
    return group_and_aggregate(
        hourly, ["respondent", "date_local"], *agg_exprs
    ).selectExpr(
        "respondent",
        "date_local",
        "year(date_local) AS summer_year",
        "month(date_local) AS month_local",
        f"{calendar.iso_weekday('date_local')} AS dow_local",
        "* EXCEPT (respondent, date_local)",
    )


def daily_mart(hourly: DataFrame) -> DataFrame:
    """Aggregate peak demand, peak hour, forecast peak and temperatures per respondent and local date."""
    return _aggregate_by_day(
        hourly,
        *_PEAK_AGGREGATES,
        "max(temp_composite_c) AS temp_max_c",
        "avg(temp_composite_c) AS temp_mean_c",
    )


def daily_peaks(readings: DataFrame, time_zone: str = calendar.LOCAL_ZONE) -> DataFrame:
    """Build the daily mart directly from the long table, with ``demand_hours`` and without temperatures.

    Daily maximums do not require pivoting the series by hour, which saves a shuffle.
    """
    return _aggregate_by_day(
        with_local_time(align_series(readings), time_zone),
        *_PEAK_AGGREGATES,
        "count(demand_mw) AS demand_hours",
    )


def label_summers(
    daily: DataFrame, as_of: date, peak_days: int = PEAK_DAYS
) -> DataFrame:
    """Filter to summer days and add ``peak_rank``, ``is_top5`` and ``is_complete_summer``.

    Tied days share a rank, so more than five can be labelled. Labels are provisional until ``as_of`` has passed the
    summer's last day.
    """
    ranked = daily.filter(calendar.in_summer("date_local")).selectExpr(
        "*",
        f"rank() OVER ({SUMMER_WINDOW} ORDER BY daily_peak_mw DESC NULLS LAST) AS peak_rank",
    )
    return ranked.selectExpr(
        "*",
        f"peak_rank <= {peak_days} AS is_top5",
        f"summer_year <= {calendar.last_complete_summer(as_of)} AS is_complete_summer",
    )


def build_label_mart(daily: DataFrame, as_of: date) -> DataFrame:
    """Build the label mart from the daily mart."""
    return label_summers(daily, as_of).selectExpr(*LABEL_COLUMNS)
