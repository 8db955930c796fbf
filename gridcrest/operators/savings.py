"""Estimate the savings from curtailing load on alarm days.

The annual capacity charge is set by the load on the summer's peak days. Each peak day caught saves its share of that
charge, and each alarm incurs a curtailment cost.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridcrest.frames import (
    group_and_aggregate,
    cross_join_values,
    lookup_join,
    repartition_for_compute,
)
from gridcrest.functions.draws import uniform_index
from gridcrest.functions.literals import literal, literals
from gridcrest.functions.measures import bin_floor
from gridcrest.operators import rules, thresholds
from gridcrest.operators.alarms import union_strategies, compute_summer_scores
from gridcrest.operators.marts import PEAK_DAYS

REPLICATES = 2_000
BAND_PERCENTILES = (10, 50, 90)
SWEPT_EVENT_COSTS = range(0, 10_001, 1_000)
BIN_DOLLARS = 2_000

# Temperature forecast error, in degrees Celsius, used for the worst case in the scenario grid.
WORST_CASE_NOISE_C = 1.0

# Tie-break order for strategies whose savings are within a tenth of a cent of the best.
STRATEGY_PREFERENCE = ("rule", "nested", "classifier")
_DOLLAR_TOLERANCE = 0.001


@dataclass(frozen=True)
class Prices:
    """Capacity rates (dollars per MW-day), the realised share of savings, and event cost (dollars per MW per alarm)."""

    low_rate: float = 269.92
    mid_rate: float = 329.17
    high_rate: float = 333.44
    capture_share: float = 0.85
    event_cost: float = 2_000.0

    @property
    def rates(self) -> dict[str, float]:
        return {
            "low": float(self.low_rate),
            "mid": float(self.mid_rate),
            "high": float(self.high_rate),
        }


DEFAULT_PRICES = Prices()
_SAVINGS_COLUMNS = {name: f"ev_{name}" for name in DEFAULT_PRICES.rates}


def _build_gross_savings_expr(rate: str, hit_rate: str, capture_share: str) -> str:
    """Build a SQL expression for annual savings in dollars per MW, before curtailment costs."""
    return f"{rate} * 365 * {hit_rate} * {capture_share}"


def with_net_savings(scores: DataFrame, prices: Prices = DEFAULT_PRICES) -> DataFrame:
    """Add net savings per curtailable MW at each capacity rate, computed from ``caught`` and ``alarms``."""
    hit_rate = f"(caught / {PEAK_DAYS})"
    cost = f"alarms * {literal(prices.event_cost)}"
    return scores.selectExpr(
        "*",
        *(
            f"{_build_gross_savings_expr(literal(rate), hit_rate, literal(prices.capture_share))} - {cost} AS {_SAVINGS_COLUMNS[name]}"
            for name, rate in prices.rates.items()
        ),
    )


def compute_classifier_savings(
    predictions: DataFrame, prices: Prices = DEFAULT_PRICES
) -> DataFrame:
    """Compute savings per backtested summer for the classifier at its fixed threshold."""
    return with_net_savings(
        compute_summer_scores(thresholds.with_alarm(predictions)), prices
    )


def compute_summer_savings(
    days: DataFrame, predictions: DataFrame, prices: Prices = DEFAULT_PRICES
) -> DataFrame:
    """Compute savings per backtested summer for the rule, classifier and nested-threshold strategies."""
    scores = union_strategies(
        rule=compute_summer_scores(rules.compute_rule_alarms(days)),
        classifier=compute_summer_scores(thresholds.with_alarm(predictions)),
        nested=thresholds.score_nested_threshold(predictions),
    )
    return with_net_savings(
        scores.select("respondent", "strategy", "summer_year", "caught", "alarms"),
        prices,
    )


def bootstrap(
    summer_savings: DataFrame, seed: int, num_replicates: int = REPLICATES
) -> DataFrame:
    """Resample each respondent's summers with replacement and compute each replicate's mean savings at every rate."""
    histories = group_and_aggregate(
        repartition_for_compute(summer_savings, "respondent"),
        ["respondent"],
        f"sort_array(collect_list(struct(summer_year, {', '.join(_SAVINGS_COLUMNS.values())}))) AS history",
    )
    index_expr = uniform_index(
        "size(history)", str(seed), "respondent", "rep", "draw_no"
    )
    samples = histories.selectExpr(
        "*", f"explode(sequence(1, {num_replicates})) AS rep"
    ).selectExpr(
        "respondent",
        "rep",
        f"transform(sort_array(transform(history, (_, draw_no) -> {index_expr})), i -> history[i]) AS drawn",
    )
    mean_exprs = (
        f"aggregate(drawn.{column}, 0D, (total, x) -> total + x) / size(drawn) AS {column}"
        for column in _SAVINGS_COLUMNS.values()
    )
    return samples.selectExpr(
        "respondent", "rep", "drawn.summer_year AS summers", *mean_exprs
    )


def compute_savings_percentiles(replicates: DataFrame) -> DataFrame:
    """Compute the exact ``BAND_PERCENTILES`` of the bootstrapped savings at each rate."""
    fractions = literals(pct / 100 for pct in BAND_PERCENTILES)
    percentiles = group_and_aggregate(
        replicates,
        ["respondent"],
        *(
            f"percentile({column}, array({fractions})) AS {name}"
            for name, column in _SAVINGS_COLUMNS.items()
        ),
    )
    return percentiles.unpivot(
        "respondent", list(_SAVINGS_COLUMNS), "rate_name", "band"
    ).selectExpr(
        "respondent",
        "rate_name",
        f"inline(arrays_zip(array({literals(BAND_PERCENTILES)}), band)) AS (pct, ev)",
    )


def compute_savings_histogram(
    replicates: DataFrame, bin_width: int = BIN_DOLLARS
) -> DataFrame:
    """Count the bootstrap replicates in each bin of mid-rate savings."""
    return group_and_aggregate(
        replicates,
        ["respondent", f"{bin_floor('ev_mid', bin_width)} AS bin_dollars"],
        "count(*) AS n_replicates",
    )


def summarize_performance(summer_savings: DataFrame, *keys: str) -> DataFrame:
    """Aggregate hit rate, alarm counts and mean mid-rate savings across summers, by respondent and ``keys``."""
    return group_and_aggregate(
        summer_savings,
        ["respondent", *keys],
        "count(*) AS n_summers",
        "sum(caught) AS total_caught",
        f"sum(caught) / ({PEAK_DAYS} * count(*)) AS hit_rate",
        "median(alarms) AS med_alarms",
        "max(alarms) AS max_alarms",
        "avg(ev_mid) AS mean_ev_mid",
    )


def compare_strategies(summer_savings: DataFrame) -> DataFrame:
    """Summarise each strategy's performance, flagging the one with the highest savings per respondent ``is_best``."""
    performance = summarize_performance(summer_savings, "strategy").selectExpr(
        "*",
        f"max(mean_ev_mid) OVER (PARTITION BY respondent) - mean_ev_mid > {literal(_DOLLAR_TOLERANCE)} AS is_beaten",
    )
    order_by = f"is_beaten, nullif(array_position(array({literals(STRATEGY_PREFERENCE)}), strategy), 0) NULLS LAST"
    return performance.selectExpr(
        "* EXCEPT (is_beaten)",
        f"row_number() OVER (PARTITION BY respondent ORDER BY {order_by}, strategy) = 1 AS is_best",
    )


def summarize_stress_performance(replicates: DataFrame) -> DataFrame:
    """Compute planning estimates per noise level: the replicates' minimum hit rate and mean ``med_alarms``."""
    return group_and_aggregate(
        replicates,
        ["respondent", "sd_c"],
        f"min(caught / ({PEAK_DAYS} * n_summers)) AS hit_rate",
        "avg(med_alarms) AS med_alarms",
    )


def _fill_site_defaults(sites: DataFrame, prices: Prices) -> DataFrame:
    return sites.selectExpr(
        "site_id",
        "respondent",
        "curtailable_mw",
        f"coalesce(capture_share, {literal(prices.capture_share)}) AS capture_share",
        f"coalesce(event_cost, {literal(prices.event_cost)}) AS event_cost",
    )


def _expand_sites_by_rate(
    sites: DataFrame, performance: DataFrame, prices: Prices
) -> DataFrame:
    stack_args = ", ".join(
        f"{literal(name)}, {literal(rate)}" for name, rate in prices.rates.items()
    )
    return lookup_join(
        _fill_site_defaults(sites, prices), performance, ["respondent"]
    ).selectExpr("*", f"stack({len(prices.rates)}, {stack_args}) AS (rate_name, rate)")


def compute_site_scenarios(
    sites: DataFrame,
    performance: DataFrame,
    scenario_col: str,
    prices: Prices = DEFAULT_PRICES,
) -> DataFrame:
    """Compute each site's annual net savings and break-even event cost at every rate.

    ``performance`` must have a ``hit_rate`` and ``med_alarms`` per respondent and value of ``scenario_col``.
    """
    site_rates = _expand_sites_by_rate(
        sites,
        performance.select("respondent", scenario_col, "hit_rate", "med_alarms"),
        prices,
    )
    return site_rates.selectExpr(
        "*",
        f"{_build_gross_savings_expr('rate', 'hit_rate', 'capture_share')} AS gross_per_mw",
    ).selectExpr(
        "site_id",
        scenario_col,
        "rate_name",
        "respondent",
        "gross_per_mw",
        "curtailable_mw * (gross_per_mw - med_alarms * event_cost) AS net_savings",
        "try_divide(gross_per_mw, med_alarms) AS break_even_cost",
    )


def build_scenario_grid(
    sites: DataFrame,
    comparison: DataFrame,
    stress_summary: DataFrame,
    prices: Prices = DEFAULT_PRICES,
) -> DataFrame:
    """Compute net savings and break-even event cost per site and rate, for the worst, nested and pooled hit rates.

    All three cases use the nested strategy's alarm count. Hit rates are rounded half up to three decimals.
    ``comparison`` holds the performance of each strategy, and ``stress_summary`` summarises the noise stress test.
    """
    cases = ("worst", "nested", "pooled")
    nested = comparison.filter("strategy = 'nested'").withColumnRenamed(
        "total_caught", "nested"
    )
    pooled = comparison.filter("strategy = 'classifier'").selectExpr(
        "respondent", "total_caught AS pooled"
    )
    worst = stress_summary.filter(f"sd_c = {literal(WORST_CASE_NOISE_C)}").selectExpr(
        "respondent", "min_caught AS worst"
    )
    total_peaks = f"({PEAK_DAYS} * n_summers)"
    hit_rates = (
        nested.join(pooled, "respondent", "left")
        .join(worst, "respondent", "left")
        .selectExpr(
            "respondent",
            "med_alarms",
            *(
                f"(2000 * {case} + {total_peaks}) DIV (2 * {total_peaks}) / 1000 AS hit_{case}"
                for case in cases
            ),
        )
    )
    gross_exprs = {
        case: _build_gross_savings_expr("rate", f"hit_{case}", "capture_share")
        for case in cases
    }
    return _expand_sites_by_rate(sites, hit_rates, prices).selectExpr(
        "site_id",
        "rate_name",
        "respondent",
        "med_alarms",
        *(f"hit_{case}" for case in cases),
        *(
            f"curtailable_mw * ({gross_exprs[case]} - med_alarms * event_cost) AS net_{case}"
            for case in cases
        ),
        *(
            f"try_divide({gross_exprs[case]}, med_alarms) AS break_even_{case}"
            for case in cases
        ),
    )


def build_dispatch_notices(
    sites: DataFrame,
    rule_decisions: DataFrame,
    predictions: DataFrame,
    prices: Prices = DEFAULT_PRICES,
) -> DataFrame:
    """Build one notice per curtailable site and day on which the rule raises an alarm in the site's region.

    Classifier ``predictions`` never add or remove a notice; they only supply its confidence and expected saving.
    """
    join_keys = ["respondent", "date_local"]
    alarm_days = rule_decisions.filter("alarm").selectExpr(
        *join_keys, "df_peak_mw - bar_mw AS margin_mw"
    )
    scored_alarms = alarm_days.join(
        thresholds.with_alarm(predictions).select(*join_keys, "p_hat", "alarm"),
        join_keys,
        "left",
    )
    peak_value = f"curtailable_mw * {_build_gross_savings_expr(literal(prices.mid_rate), f'(1 / {PEAK_DAYS})', 'capture_share')}"
    return lookup_join(
        _fill_site_defaults(sites, prices).filter("curtailable_mw > 0"),
        scored_alarms,
        ["respondent"],
    ).selectExpr(
        "site_id",
        "date_local",
        "respondent",
        "margin_mw",
        "p_hat",
        "CASE WHEN p_hat IS NULL THEN 'unscored' WHEN alarm THEN 'confirmed' ELSE 'rule_only' END AS conviction",
        "curtailable_mw * event_cost AS curtail_cost",
        f"{peak_value} AS peak_value",
        f"p_hat * {peak_value} AS expected_saving",
    )


def compute_settlements(
    sites: DataFrame, performance: DataFrame, prices: Prices = DEFAULT_PRICES
) -> DataFrame:
    """Compute each curtailable site's savings and costs from following its region's rule alarms for one summer."""
    rule_performance = performance.select(
        "respondent", "rule_alarm_days", "rule_caught"
    )
    gross_expr = _build_gross_savings_expr(
        literal(prices.mid_rate), f"(rule_caught / {PEAK_DAYS})", "capture_share"
    )
    return lookup_join(
        _fill_site_defaults(sites, prices).filter("curtailable_mw > 0"),
        rule_performance,
        ["respondent"],
    ).selectExpr(
        "site_id",
        "respondent",
        "curtailable_mw",
        "rule_alarm_days",
        "rule_caught",
        f"curtailable_mw * {gross_expr} AS gross_savings",
        "curtailable_mw * rule_alarm_days * event_cost AS curtail_cost",
        "gross_savings - curtail_cost AS net_savings",
    )


def sweep_event_costs(
    sites: DataFrame, scores: DataFrame, prices: Prices = DEFAULT_PRICES
) -> DataFrame:
    """Aggregate net savings and profitable sites by respondent and event cost, from one strategy's summer scores."""
    performance = summarize_performance(with_net_savings(scores, prices)).select(
        "respondent", "hit_rate", "med_alarms"
    )
    site_performance = lookup_join(
        _fill_site_defaults(sites, prices).filter("curtailable_mw > 0"),
        performance,
        ["respondent"],
    )
    gross_expr = _build_gross_savings_expr(
        literal(prices.mid_rate), "hit_rate", "capture_share"
    )
    site_savings = cross_join_values(
        site_performance, "swept_cost", SWEPT_EVENT_COSTS
    ).selectExpr(
        "*", f"curtailable_mw * ({gross_expr} - med_alarms * swept_cost) AS net"
    )
    return group_and_aggregate(
        site_savings,
        ["respondent", "swept_cost"],
        "count(*) AS n_sites",
        "sum(net) AS net_savings",
        "count_if(net > 0) AS paying_sites",
        "sum(IF(net > 0, curtailable_mw, 0)) AS paying_mw",
    )
