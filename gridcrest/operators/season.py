"""Daily alarm decisions for the current summer, and end-of-season performance reporting."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridcrest.frames import group_and_aggregate, union_by_name
from gridcrest.operators import classifier, rules, tails, thresholds

# Return period, in summers, of the return level that the closing report tracks year over year.
PLANNING_SUMMERS = 10

_JOIN_KEYS = ["respondent"]


def mark_complete_through(days: DataFrame, summer_year: int) -> DataFrame:
    """Set ``is_complete_summer`` to true for days up to and including the given summer, and false for later ones."""
    return days.withColumn("is_complete_summer", col("summer_year") <= summer_year)


def compute_alarm_decisions(
    days: DataFrame, floors: DataFrame, models: DataFrame
) -> DataFrame:
    """Compute the current summer's daily rule and classifier alarms. A missing model or feature gives null ``p_hat``."""
    day_keys = ["respondent", "date_local"]
    rule_alarms = rules.apply_rule(days.join(floors, _JOIN_KEYS, "left"))
    classifier_alarms = thresholds.with_alarm(
        classifier.score_current_summer(days, models)
    )
    return rule_alarms.selectExpr(
        *day_keys, "df_peak_mw", "bar_mw", "alarm AS rule_alarm"
    ).join(
        classifier_alarms.selectExpr(*day_keys, "p_hat", "alarm AS classifier_alarm"),
        day_keys,
        "left",
    )


def summarize_live_performance(days: DataFrame) -> DataFrame:
    """Summarise the incomplete summer per respondent: its peak dates, and each strategy's alarms and peaks caught."""
    classifier_alarms = thresholds.with_alarm(
        classifier.compute_live_scores(days)
    ).selectExpr("respondent", "date_local", "alarm AS classifier_alarm")
    return group_and_aggregate(
        rules.compute_live_alarms(days).join(
            classifier_alarms, ["respondent", "date_local"], "left"
        ),
        _JOIN_KEYS,
        "sort_array(collect_list(IF(is_top5, date_local, NULL))) AS peak_dates",
        "count_if(alarm) AS rule_alarm_days",
        "count_if(alarm AND is_top5) AS rule_caught",
        "count(classifier_alarm) AS scored_days",
        "count_if(classifier_alarm) AS classifier_alarm_days",
        "count_if(classifier_alarm AND is_top5) AS classifier_caught",
    )


def build_closing_report(
    performance: DataFrame,
    settlements: DataFrame,
    model_snapshots: Mapping[str, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Add total site ``net_savings`` and each model snapshot's floor and return level to the performance summary."""
    metrics = {"net_savings": settlements.select(*_JOIN_KEYS, "net_savings")}
    for name, (floors, _) in model_snapshots.items():
        metrics[f"{name}_floor_mw"] = floors.select(*_JOIN_KEYS, "floor_mw")
    for name, (_, tail_fits) in model_snapshots.items():
        metrics[f"{name}_level_mw"] = tails.return_levels(
            tail_fits, [PLANNING_SUMMERS]
        ).select(*_JOIN_KEYS, "level_mw")
    combined = union_by_name(
        *(df.toDF(*_JOIN_KEYS, name) for name, df in metrics.items())
    )
    totals = group_and_aggregate(
        combined, _JOIN_KEYS, *(f"sum({name}) AS {name}" for name in metrics)
    )
    return performance.join(totals, _JOIN_KEYS, "left").fillna(0.0, ["net_savings"])
