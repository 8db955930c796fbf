"""Rule-based alarms: curtail when the forecast peak is at least the peak threshold (``bar_mw``) minus a buffer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridcrest.frames import group_and_aggregate, cross_join_values
from gridcrest.functions.literals import literal
from gridcrest.operators.alarms import compute_overall_scores, compute_summer_scores

BUFFER_MW = 1_000
SWEPT_BUFFERS_MW = (0, 1_000, 2_000, 3_000, 5_000, 8_000)

# The cutoff is null or too low early in a summer, so this quantile of past forecast peaks is used as a lower bound.
FLOOR_QUANTILE = 0.75

_FLOOR_EXPR = f"percentile(df_peak_mw, {literal(FLOOR_QUANTILE)})"


def _build_alarm_expr(buffer_mw: str, include_weekends: str) -> str:
    return f"(df_peak_mw >= bar_mw - {buffer_mw} AND ({include_weekends} OR NOT is_weekend)) IS TRUE AS alarm"


def compute_forecast_floors(days: DataFrame) -> DataFrame:
    """Compute each respondent's ``floor_mw`` from its complete summers."""
    return group_and_aggregate(
        days.filter("is_complete_summer"), ["respondent"], f"{_FLOOR_EXPR} AS floor_mw"
    )


def apply_rule(
    days: DataFrame, buffer_mw: float = BUFFER_MW, include_weekends: bool = True
) -> DataFrame:
    """Add ``bar_mw`` and ``alarm`` to daily features with ``floor_mw``. A null forecast or threshold gives no alarm."""
    with_threshold = days.selectExpr(
        "*", "greatest(s2d_top5_cutoff, floor_mw) AS bar_mw"
    )
    return with_threshold.selectExpr(
        "*", _build_alarm_expr(literal(buffer_mw), literal(include_weekends))
    )


def compute_rule_alarms(
    days: DataFrame, buffer_mw: float = BUFFER_MW, include_weekends: bool = True
) -> DataFrame:
    """Apply the rule to each day of the complete summers, using a per-respondent floor computed over all of them."""
    with_floor = days.filter("is_complete_summer").selectExpr(
        "*", f"{_FLOOR_EXPR} OVER (PARTITION BY respondent) AS floor_mw"
    )
    return apply_rule(with_floor, buffer_mw, include_weekends)


def compute_live_alarms(days: DataFrame) -> DataFrame:
    """Apply the rule to each day of the incomplete summers, using the floor from the complete summers."""
    return apply_rule(
        days.filter("NOT is_complete_summer").join(
            compute_forecast_floors(days), "respondent", "left"
        )
    )


def compute_buffer_scores(
    days: DataFrame, buffers_mw: Sequence[int] = SWEPT_BUFFERS_MW
) -> DataFrame:
    """Score each summer for every buffer size, with and without weekend alarms."""
    param_grid = cross_join_values(
        cross_join_values(
            compute_rule_alarms(days).drop("alarm"), "weekends", [True, False]
        ),
        "buffer_mw",
        buffers_mw,
    )
    return compute_summer_scores(
        param_grid.selectExpr("*", _build_alarm_expr("buffer_mw", "weekends")),
        "weekends",
        "buffer_mw",
    )


def sweep_buffers(
    days: DataFrame, buffers_mw: Sequence[int] = SWEPT_BUFFERS_MW
) -> DataFrame:
    """Aggregate peaks caught and alarms raised across all summers, per buffer size and weekend setting."""
    return compute_overall_scores(
        compute_buffer_scores(days, buffers_mw), "weekends", "buffer_mw"
    )


def find_missed_peaks(days: DataFrame, buffer_mw: float = BUFFER_MW) -> DataFrame:
    """Return the peak days missed by a weekday-only rule, flagging those that weekend alarms would have caught."""
    missed = compute_rule_alarms(days, buffer_mw).filter(
        "is_top5 AND (is_weekend OR NOT alarm)"
    )
    return missed.selectExpr(
        "respondent",
        "date_local",
        "is_weekend",
        "df_peak_mw",
        "s2d_top5_cutoff",
        "bar_mw",
        "alarm AS caught_with_weekends",
    )
