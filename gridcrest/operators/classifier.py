"""Per-respondent ridge logistic regression that predicts the probability of a summer day being a peak day.

Folds are represented as rows rather than driver-side loops: Spark builds and imputes them, fits all respondents' folds
in parallel, and scores by joining days to the fitted weights. A fold has at most 122 rows per summer, regardless of
the raw data volume.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridcrest.frames import (
    group_and_aggregate,
    apply_per_group,
    repartition_for_compute,
)
from gridcrest.functions.calendar import summer_end
from gridcrest.functions.literals import literal
from gridcrest.operators.rules import FLOOR_QUANTILE
from gridcrest.session import materialize
from gridcrest.solvers import ridge

FEATURES = ("df_vs_cutoff", "temp_fc_max", "days_left", "recent_max_7d", "is_weekend")
MIN_DAYS_PER_LABEL = 5

FOLD_KEYS = ["respondent", "fold_year"]
FOLD_COLUMNS = (
    *FOLD_KEYS,
    "date_local",
    "is_test",
    "is_top5",
    "floor_mw",
    "cutoff_mw",
    *FEATURES,
)

MODEL_SCHEMA = """
    variant int, penalties array<double>, cv_deviances array<double>, cv_errors array<double>, chosen_step int,
    intercept double, weights array<double>"""

_FOLD_WINDOW = f"OVER (PARTITION BY {', '.join(FOLD_KEYS)})"
_DAYS_TO_SUMMER_END_EXPR = f"date_diff({summer_end('summer_year')}, date_local)"

# Small enough for the working arrays to fit in the CPU cache.
_VARIANT_BATCH_SIZE = 8

# Tasks per core for folds with variants, which are slow to fit.
VARIANT_WAVES = 4


def filter_scorable_days(days: DataFrame) -> DataFrame:
    """Keep summer days that have all required features. Missing cutoffs are imputed later."""
    scorable = days.filter(
        "recent_max_7d IS NOT NULL AND df_peak_mw IS NOT NULL AND temp_fc_max IS NOT NULL"
    )
    return scorable.selectExpr(
        "respondent",
        "date_local",
        "summer_year",
        "is_complete_summer",
        "is_top5",
        "df_peak_mw",
        "s2d_top5_cutoff",
        "temp_fc_max",
        "days_left",
        "recent_max_7d",
        "is_weekend",
    )


def filter_usable_days(days: DataFrame) -> DataFrame:
    """Keep scorable days with final labels, which can be used for training and testing."""
    return filter_scorable_days(days).filter("is_complete_summer")


def impute_cutoffs(folds: DataFrame) -> DataFrame:
    """Impute missing cutoffs with each fold's ``floor_mw``, computed from training rows only to prevent leakage."""
    floor_expr = f"percentile(IF(is_test, NULL, df_peak_mw), {literal(FLOOR_QUANTILE)}) {_FOLD_WINDOW}"
    return (
        folds.selectExpr("*", f"{floor_expr} AS floor_mw")
        .selectExpr("*", "coalesce(s2d_top5_cutoff, floor_mw) AS cutoff_mw")
        .selectExpr("*", "df_peak_mw - cutoff_mw AS df_vs_cutoff")
    )


def build_season_folds(usable_days: DataFrame) -> DataFrame:
    """Build leave-one-summer-out folds that test on ``fold_year`` and train on the respondent's other summers."""
    with_summers = usable_days.selectExpr(
        "*", "collect_set(summer_year) OVER (PARTITION BY respondent) AS summers"
    )
    folds = with_summers.filter("size(summers) > 1").selectExpr(
        "* EXCEPT (summers)", "explode(summers) AS fold_year"
    )
    return impute_cutoffs(folds.selectExpr("*", "summer_year = fold_year AS is_test"))


def _with_variants(folds: DataFrame) -> DataFrame:
    if "temp_variants" in folds.columns:
        return folds
    return folds.selectExpr("*", "array(temp_fc_max) AS temp_variants")


def _fit_fold(training: pa.Table, whole_path: bool) -> list[dict]:
    training = training.sort_by([("is_top5", "ascending"), ("date_local", "ascending")])
    labels = training["is_top5"].to_numpy().astype(float)
    features = np.column_stack([training[name].to_numpy() for name in FEATURES]).astype(
        float
    )
    temperatures = (
        training["temp_variants"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(labels), -1)
        .T
    )
    search_fn = ridge.cross_validate if whole_path else ridge.choose
    models, path = [], None
    for start in range(0, len(temperatures), _VARIANT_BATCH_SIZE):
        batch = temperatures[start : start + _VARIANT_BATCH_SIZE]
        variants = np.repeat(features[None], len(batch), axis=0)
        variants[:, :, FEATURES.index("temp_fc_max")] = batch
        path = search_fn(variants, labels, like=path)
        models += [dict(zip(path._fields, values)) for values in zip(*path)]
    return [model | {"variant": variant} for variant, model in enumerate(models)]


def fit_folds(folds: DataFrame, whole_path: bool = True) -> DataFrame:
    """Fit a cross-validated model for each fold that has enough training rows of both classes.

    If there is a ``temp_variants`` array column, each fold is refitted for every array index, returned as ``variant``.
    Only ``extract_penalty_path`` requires ``whole_path``; the selected models are the same either way.
    """
    waves = VARIANT_WAVES if "temp_variants" in folds.columns else 1
    training = repartition_for_compute(
        _with_variants(folds).filter("NOT is_test"), *FOLD_KEYS, waves=waves
    ).selectExpr(
        *FOLD_KEYS,
        "date_local",
        "is_top5",
        *FEATURES,
        "temp_variants",
        f"least(count_if(is_top5) {_FOLD_WINDOW}, count_if(NOT is_top5) {_FOLD_WINDOW}) AS rarer_label_days",
    )
    fit_fn = partial(_fit_fold, whole_path=whole_path)
    return apply_per_group(
        training.filter(f"rarer_label_days >= {MIN_DAYS_PER_LABEL}"),
        FOLD_KEYS,
        fit_fn,
        MODEL_SCHEMA,
    )


def build_probability_expr(
    intercept: str = "intercept", weights: str = "weights"
) -> str:
    """Build the SQL expression for the logistic regression probability over ``FEATURES``."""
    weighted_sum = " + ".join(
        f"{weights}[{i}] * double({name})" for i, name in enumerate(FEATURES)
    )
    return f"1 / (1 + exp(-({intercept} + {weighted_sum})))"


def score_folds(folds: DataFrame, models: DataFrame) -> DataFrame:
    """Score each fitted fold's test rows once per variant, returning the chosen ``penalty`` and probability ``p_hat``.

    A fold's models are joined as a single array, so rows are only duplicated per variant after the shuffle.
    """
    model_expr = (
        "struct(variant, penalties[chosen_step] AS penalty, intercept, weights)"
    )
    test_days = _with_variants(folds).filter("is_test").drop("temp_fc_max")
    joined = test_days.join(
        group_and_aggregate(models, FOLD_KEYS, f"collect_list({model_expr}) AS models"),
        FOLD_KEYS,
    )
    exploded = joined.selectExpr("*", "inline(models)").selectExpr(
        "*", "temp_variants[variant] AS temp_fc_max"
    )
    return exploded.selectExpr(
        "respondent",
        "date_local",
        "summer_year",
        "days_left",
        "is_top5",
        "variant",
        "penalty",
        f"{build_probability_expr()} AS p_hat",
    )


def run_backtest(days: DataFrame) -> DataFrame:
    """Predict each usable day's peak probability with a model trained with that summer held out."""
    folds = build_season_folds(materialize(filter_usable_days(days)))
    return score_folds(folds, fit_folds(folds, whole_path=False)).drop(
        "days_left", "variant"
    )


def extract_penalty_path(models: DataFrame) -> DataFrame:
    """Return each step of every fold's regularization path, flagging the one chosen by the one-standard-error rule."""
    steps = models.selectExpr("*", "posexplode(penalties) AS (step_no, penalty)")
    return steps.selectExpr(
        *FOLD_KEYS,
        "step_no",
        "penalty",
        "cv_deviances[step_no] AS cv_deviance",
        "cv_errors[step_no] AS cv_se",
        "step_no = chosen_step AS chosen",
    )


def compute_live_scores(days: DataFrame) -> DataFrame:
    """Score the current summer's days with a model trained on all of the respondent's completed summers.

    The current summer's last observed date is just today, so its ``days_left`` counts to the calendar end of summer.
    """
    single_fold = materialize(filter_scorable_days(days)).selectExpr(
        "* EXCEPT (days_left)",
        f"IF(is_complete_summer, days_left, {_DAYS_TO_SUMMER_END_EXPR}) AS days_left",
        "max(summer_year) OVER (PARTITION BY respondent) AS fold_year",
        "NOT is_complete_summer AS is_test",
    )
    folds = impute_cutoffs(single_fold)
    models = fit_folds(folds, whole_path=False)
    return score_folds(folds, models).select(
        "respondent", "date_local", "days_left", "p_hat"
    )


def fit_completed_summers(days: DataFrame) -> DataFrame:
    """Fit one model per respondent on all completed summers, including the ``floor_mw`` used to impute cutoffs."""
    training = impute_cutoffs(
        materialize(filter_usable_days(days)).selectExpr(
            "*", "0 AS fold_year", "false AS is_test"
        )
    )
    return (
        fit_folds(training, whole_path=False)
        .join(training.select(*FOLD_KEYS, "floor_mw").distinct(), FOLD_KEYS)
        .selectExpr(
            "respondent",
            "floor_mw",
            "penalties[chosen_step] AS penalty",
            "intercept",
            "weights",
        )
    )


def score_current_summer(days: DataFrame, models: DataFrame) -> DataFrame:
    """Score the current summer's days like ``compute_live_scores``, using models from ``fit_completed_summers``."""
    imputed = (
        filter_scorable_days(days)
        .join(models, "respondent")
        .selectExpr(
            "* EXCEPT (days_left)",
            f"{_DAYS_TO_SUMMER_END_EXPR} AS days_left",
            "df_peak_mw - coalesce(s2d_top5_cutoff, floor_mw) AS df_vs_cutoff",
        )
    )
    return imputed.selectExpr(
        "respondent", "date_local", "days_left", f"{build_probability_expr()} AS p_hat"
    )
