"""Build the datasets that feed the dashboard views."""

from pyspark.sql import DataFrame

from gridcrest.frames import group_and_aggregate
from gridcrest.functions.literals import literal
from gridcrest.operators.alarms import with_outcome
from gridcrest.operators.thresholds import with_alarm

# Dates are mapped to this year so that summers can be overlaid on a shared axis.
AXIS_YEAR = 2000


def build_summer_days_feed(days: DataFrame) -> DataFrame:
    """Return each day of the completed summers with its peak demand, peak hour and label."""
    return days.filter("is_complete_summer").selectExpr(
        "respondent",
        "date_local",
        "summer_year",
        "daily_peak_mw",
        "is_top5",
        "hour_of_peak",
        f"make_date({AXIS_YEAR}, month(date_local), day(date_local)) AS axis_date",
    )


def build_outcome_feed(scored: DataFrame, daily: DataFrame) -> DataFrame:
    """Return each backtest day's alarm and outcome at the chosen threshold, joined with its daily peak."""
    join_keys = ["respondent", "date_local"]
    outcomes = with_outcome(
        with_alarm(scored.select(*join_keys, "summer_year", "p_hat", "is_top5"))
    )
    return outcomes.join(daily.select(*join_keys, "daily_peak_mw"), join_keys, "left")


def build_headline_metrics(
    summer_days: DataFrame,
    comparison: DataFrame,
    return_levels: DataFrame,
    savings_band: DataFrame,
) -> DataFrame:
    """Return each respondent's record peak, peaks caught per strategy, ten-summer return level and savings range.

    Unavailable metrics are null.
    """
    headline = group_and_aggregate(
        summer_days,
        ["respondent"],
        "max(daily_peak_mw) AS record_mw",
        "min_by(date_local, IF(daily_peak_mw IS NULL, NULL, struct(-daily_peak_mw, date_local))) AS record_date",
    )
    caught_counts = group_and_aggregate(
        comparison,
        ["respondent"],
        *(
            f"max(total_caught) FILTER (WHERE strategy = {literal(strategy)}) AS {strategy}_caught"
            for strategy in ("rule", "classifier", "nested")
        ),
    )
    ten_summer_levels = return_levels.filter("return_summers = 10").selectExpr(
        "respondent", "level_mw AS level_10_mw"
    )
    savings_range = group_and_aggregate(
        savings_band.filter("rate_name = 'mid'"),
        ["respondent"],
        "max(ev) FILTER (WHERE pct = 10) AS ev_p10",
        "max(ev) FILTER (WHERE pct = 90) AS ev_p90",
    )
    for metrics in (caught_counts, ten_summer_levels, savings_range):
        headline = headline.join(metrics, "respondent", "left")
    return headline
