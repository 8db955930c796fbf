"""A single peak-day classifier trained on all respondents, so those with short histories benefit from pooled data.

The training set grows with the number of respondents, so training is distributed with MLlib.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridcrest.functions.literals import literal, literals
from gridcrest.operators.classifier import (
    FEATURES,
    impute_cutoffs,
    build_probability_expr,
    filter_usable_days,
)
from gridcrest.solvers import ConvergenceError
from gridcrest.sources.tables import empty_table

PENALTY = 0.01

_MAX_STEPS = 500


def normalize_days(days: DataFrame, test_year: int) -> DataFrame:
    """Return usable days through the test year, with MW features divided by each respondent's training floor."""
    single_fold = (
        filter_usable_days(days)
        .filter(f"summer_year <= {test_year}")
        .selectExpr(
            "*", f"{test_year} AS fold_year", f"summer_year = {test_year} AS is_test"
        )
    )
    return (
        impute_cutoffs(single_fold)
        .filter("floor_mw IS NOT NULL")
        .selectExpr(
            "* EXCEPT (df_vs_cutoff, recent_max_7d)",
            "df_vs_cutoff / floor_mw AS df_vs_cutoff",
            "recent_max_7d / floor_mw AS recent_max_7d",
        )
    )


def fit(training: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Fit the model and return one row of ``intercept`` and ``weights``, or no rows if either class is missing.

    ``training`` is scanned more than once. MLlib standardises by the sample standard deviation, so features are
    standardised here by the population standard deviation instead, to match the per-respondent models' regularisation.
    """
    spark = training.sparkSession
    feature_exprs = [f"double({name})" for name in FEATURES]
    inverse_stddev_exprs = (
        f"IF(min({feature}) < max({feature}), try_divide(1, stddev_pop({feature})), 0)"
        for feature in feature_exprs
    )
    has_both_classes, means, scales = training.selectExpr(
        "any(is_top5) AND NOT every(is_top5)",
        f"array({', '.join(f'avg({feature})' for feature in feature_exprs)})",
        f"array({', '.join(inverse_stddev_exprs)})",
    ).first()
    if not has_both_classes:
        return empty_table(spark, "intercept double, weights array<double>")

    scaled_features = ", ".join(
        f"({feature} - {literal(mean)}) * {literal(scale)}"
        for feature, mean, scale in zip(feature_exprs, means, scales)
    )
    examples = training.select(
        expr("double(is_top5) AS label"),
        array_to_vector(expr(f"array({scaled_features})")).alias("features"),
    )
    model = LogisticRegression(
        regParam=penalty, standardization=False, tol=1e-13, maxIter=_MAX_STEPS
    ).fit(examples)
    if model.summary.totalIterations >= _MAX_STEPS:
        raise ConvergenceError(
            f"The shared classifier did not converge in {_MAX_STEPS} steps."
        )
    weights = [
        float(weight) * scale
        for weight, scale in zip(model.coefficients.toArray(), scales)
    ]
    intercept = model.intercept - sum(
        weight * mean for weight, mean in zip(weights, means)
    )
    return spark.sql(
        f"SELECT {literal(intercept)} AS intercept, array({literals(weights)}) AS weights"
    )


def score(days: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``p_hat`` to the output of ``normalize_days``. Return no rows if ``model`` is empty."""
    model_row = model.first()
    if model_row is None:
        return days.selectExpr("*", "double(NULL) AS p_hat").limit(0)
    p_hat = build_probability_expr(
        literal(model_row.intercept), f"array({literals(model_row.weights)})"
    )
    return days.selectExpr("*", f"{p_hat} AS p_hat")
