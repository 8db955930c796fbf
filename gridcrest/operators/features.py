"""Point-in-time features available on the morning of a summer day, and checks for look-ahead leakage."""

from datetime import date

from pyspark.sql import DataFrame

from gridcrest.frames import group_and_aggregate
from gridcrest.functions import calendar
from gridcrest.functions.literals import literal
from gridcrest.operators.marts import PEAK_DAYS, SUMMER_WINDOW, label_summers

RECENT_DAYS = 7

FEATURE_COLUMNS = (
    "respondent",
    "date_local",
    "summer_year",
    "df_peak_mw",
    "temp_fc_max",
    "is_weekend",
    "days_left",
    "s2d_top5_cutoff",
    "df_vs_cutoff",
    "recent_max_7d",
)

_SUMMER_DATE_WINDOW = f"{SUMMER_WINDOW} ORDER BY date_local"


def with_features(
    daily: DataFrame, peak_days: int = PEAK_DAYS, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Filter to summer days and add their features, computed over a single window partition of at most 122 rows.

    ``s2d_top5_cutoff`` is the summer's fifth-highest peak through the previous day. ``recent_max_7d`` covers the
    previous seven rows, and ``days_left`` counts to the summer's last observed date. If temperatures are present, the
    observed maximum is used as a forecast proxy, ``temp_fc_max``; the noise stress test measures the optimistic bias.
    """
    prior_peaks_expr = f"collect_list(daily_peak_mw) OVER ({_SUMMER_DATE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    last_date_expr = f"max(date_local) OVER ({_SUMMER_DATE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    days = daily.filter(calendar.in_summer("date_local")).selectExpr(
        "*",
        f"{calendar.is_weekend('date_local')} AS is_weekend",
        f"date_diff({last_date_expr}, date_local) AS days_left",
        f"get(sort_array({prior_peaks_expr}, false), {peak_days - 1}) AS s2d_top5_cutoff",
        f"max(daily_peak_mw) OVER ({_SUMMER_DATE_WINDOW} ROWS BETWEEN {recent_days} PRECEDING AND 1 PRECEDING) AS recent_max_7d",
    )
    features = days.selectExpr("*", "df_peak_mw - s2d_top5_cutoff AS df_vs_cutoff")
    return features.withColumnRenamed("temp_max_c", "temp_fc_max")


def build_feature_mart(daily: DataFrame) -> DataFrame:
    """Build the feature mart from the daily mart."""
    return with_features(daily).selectExpr(*FEATURE_COLUMNS)


def summer_days(daily: DataFrame, as_of: date) -> DataFrame:
    """Return summer days with their peaks, labels and features, the input to every backtest.

    One shuffle by respondent serves both these windows and downstream per-respondent steps, and no join is needed.
    """
    repartitioned = daily.filter(calendar.in_summer("date_local")).repartition(
        "respondent"
    )
    return with_features(label_summers(repartitioned, as_of))


def join_marts(features: DataFrame, labels: DataFrame, daily: DataFrame) -> DataFrame:
    """Rebuild the ``summer_days`` rows by joining the stored feature, label and daily marts."""
    join_keys = ["respondent", "date_local"]
    return features.join(labels.drop("summer_year"), join_keys).join(
        daily.select(*join_keys, "hour_of_peak"), join_keys
    )


def summarize_feature_coverage(features: DataFrame) -> DataFrame:
    """Return the row count, respondent count and date range of a feature table, per summer."""
    return group_and_aggregate(
        features,
        ["summer_year"],
        "count(*) AS n_rows",
        "count(DISTINCT respondent) AS n_respondents",
        "min(date_local) AS first_date",
        "max(date_local) AS last_date",
    )


def build_feature_audit(days: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the forecast, running cutoff and actual peak in whole MW over an inclusive date range, for manual review."""
    return days.filter(
        f"date_local BETWEEN {literal(start_date)} AND {literal(end_date)}"
    ).selectExpr(
        "respondent",
        "date_local",
        "round(df_peak_mw) AS df_peak",
        "round(s2d_top5_cutoff) AS cutoff",
        "round(daily_peak_mw) AS actual_peak",
    )


def check_leakage(features: DataFrame, daily: DataFrame) -> DataFrame:
    """Check a feature table's cutoff for look-ahead leakage against the daily peaks, per summer.

    A valid cutoff never decreases, and increases only after a day whose peak exceeded it. A cutoff that includes the
    current day's peak increases one day early, which is counted in ``n_unexplained``.
    """
    join_keys = ["respondent", "date_local"]
    cutoffs = features.selectExpr(
        *join_keys, "summer_year", "s2d_top5_cutoff AS cutoff"
    )
    lagged = cutoffs.join(
        daily.select(*join_keys, "daily_peak_mw"), join_keys, "left"
    ).selectExpr(
        "*",
        f"lag(cutoff) OVER ({_SUMMER_DATE_WINDOW}) AS last_cutoff",
        f"lag(daily_peak_mw) OVER ({_SUMMER_DATE_WINDOW}) AS last_peak",
    )
    return group_and_aggregate(
        lagged,
        ["respondent", "summer_year"],
        "count(*) AS n_days",
        "count(cutoff) AS defined_days",
        "count_if(cutoff > last_cutoff) AS n_rises",
        "count_if(last_cutoff IS NOT NULL AND (cutoff >= last_cutoff) IS NOT TRUE) AS n_falls",
        "count_if(cutoff > last_cutoff AND (last_peak > last_cutoff) IS NOT TRUE) AS n_unexplained",
    ).selectExpr("*", "n_falls = 0 AND n_unexplained = 0 AS passed")
