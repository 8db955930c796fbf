"""Convert peak probabilities to alarms and tune the decision threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridcrest.frames import group_and_aggregate, first_per_key, cross_join_values
from gridcrest.functions.literals import literal
from gridcrest.functions.measures import sorted_median
from gridcrest.operators.alarms import compute_overall_scores, compute_summer_scores

ALARM_THRESHOLD = 0.10
SWEPT_THRESHOLDS = tuple(i / 50 for i in range(1, 31))
ALARM_BUDGET = 17


def with_alarm(predictions: DataFrame, threshold: float = ALARM_THRESHOLD) -> DataFrame:
    """Add an ``alarm`` column that is true when ``p_hat`` is strictly above the threshold."""
    return predictions.selectExpr("*", f"p_hat > {literal(threshold)} AS alarm")


def summarize_class_separation(predictions: DataFrame) -> DataFrame:
    """Summarise the distribution of predicted probabilities for peak and non-peak days."""
    return group_and_aggregate(
        predictions,
        ["respondent", "is_top5"],
        "count(*) AS n_days",
        "min(p_hat) AS min_p",
        "median(p_hat) AS median_p",
        "avg(p_hat) AS mean_p",
        "max(p_hat) AS max_p",
    )


def _compute_threshold_scores(
    predictions: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    # Shuffle once, before the cross join multiplies the rows; all later steps reuse the partitioning by respondent.
    expanded = cross_join_values(
        predictions.repartition("respondent"), "tau", thresholds
    )
    return compute_summer_scores(
        expanded.selectExpr("*", "p_hat > tau AS alarm"), "tau"
    )


def compute_threshold_frontier(
    predictions: DataFrame, thresholds: Sequence[float] = SWEPT_THRESHOLDS
) -> DataFrame:
    """Compute the trade-off between peaks caught and alarms per summer at each threshold ``tau``."""
    return compute_overall_scores(
        _compute_threshold_scores(predictions, thresholds), "tau"
    )


def select_operating_points(
    frontier: DataFrame, alarm_budget: int = ALARM_BUDGET, max_rank: int = 3
) -> DataFrame:
    """Select the top thresholds, including ties, for fewest alarms at full recall and highest recall within budget."""
    goals = frontier.selectExpr(
        "*",
        f"""stack(2, 'perfect_catch', total_caught = peak_days, med_alarms,
                     'alarm_budget', med_alarms <= {alarm_budget}, double(-total_caught)) AS (goal, is_met, cost)""",
    )
    ranked = goals.filter("is_met").selectExpr(
        "respondent",
        "goal",
        "tau",
        "rank() OVER (PARTITION BY respondent, goal ORDER BY cost) AS goal_rank",
        "total_caught",
        "med_alarms",
        "max_alarms",
    )
    return ranked.filter(f"goal_rank <= {max_rank}")


def score_nested_threshold(
    predictions: DataFrame, thresholds: Sequence[float] = SWEPT_THRESHOLDS
) -> DataFrame:
    """Score each summer at ``tau_star``, chosen on the other summers by most peaks caught, then fewest median alarms.

    The models are not refitted, so the other summers' models were trained on the held-out summer. It is only excluded
    from threshold selection.
    """
    threshold_window = "OVER (PARTITION BY respondent, tau)"
    scores = _compute_threshold_scores(predictions, thresholds).selectExpr(
        "*",
        f"sum(caught) {threshold_window} - caught AS others_caught",
        f"collect_list(struct(alarms, summer_year)) {threshold_window} AS summers",
    )
    candidates = scores.filter("size(summers) > 1").selectExpr(
        "*",
        "sort_array(filter(summers, other -> other.summer_year != summer_year).alarms) AS others_alarms",
    )
    best = first_per_key(
        candidates,
        ["respondent", "summer_year"],
        f"others_caught DESC, {sorted_median('others_alarms')}, tau",
    )
    return best.selectExpr(
        "respondent", "summer_year", "tau AS tau_star", "caught", "alarms"
    )
