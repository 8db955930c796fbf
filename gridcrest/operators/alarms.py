"""Evaluate alarm strategies against the actual peak days."""

from pyspark.sql import DataFrame

from gridcrest.frames import group_and_aggregate, union_by_name
from gridcrest.functions.literals import literal


def with_outcome(days: DataFrame) -> DataFrame:
    """Add an ``outcome`` column that classifies each day by ``alarm`` and ``is_top5``."""
    return days.selectExpr(
        "*",
        "IF(is_top5, IF(alarm, 'caught peak', 'missed peak'), IF(alarm, 'false alarm', 'quiet')) AS outcome",
    )


def compute_summer_scores(days: DataFrame, *param_columns: str) -> DataFrame:
    """Count peak days, ``caught`` peak days and ``alarms`` per respondent, summer and any swept parameter columns."""
    return group_and_aggregate(
        days,
        ["respondent", *param_columns, "summer_year"],
        "count_if(is_top5) AS peak_days",
        "count_if(alarm AND is_top5) AS caught",
        "count_if(alarm) AS alarms",
    )


def compute_overall_scores(scores: DataFrame, *param_columns: str) -> DataFrame:
    """Aggregate scores across summers: total and caught peak days, and the median and maximum alarms per summer."""
    return group_and_aggregate(
        scores,
        ["respondent", *param_columns],
        "sum(peak_days) AS peak_days",
        "sum(caught) AS total_caught",
        "median(alarms) AS med_alarms",
        "max(alarms) AS max_alarms",
    )


def union_strategies(**strategies: DataFrame) -> DataFrame:
    """Union the results of several strategies, adding each keyword name as the ``strategy`` column."""
    return union_by_name(
        *(
            df.selectExpr("*", f"{literal(name)} AS strategy")
            for name, df in strategies.items()
        )
    )


def count_outcomes(days: DataFrame) -> DataFrame:
    """Return confusion matrix counts per respondent and strategy."""
    return group_and_aggregate(
        with_outcome(days), ["respondent", "strategy", "outcome"], "count(*) AS n_days"
    )
