"""Per-respondent additive model of hourly demand, with smooth temperature, hour and season terms and weekday effects.

The spline bases are Spark columns shared by fitting, prediction and grid evaluation. Fitting aggregates each
respondent-year into a cross-product matrix, then solves each respondent's model from the sum of those matrices. Each
model is stored as one row, and prediction joins the hourly data to those rows.
"""

from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridcrest.frames import (
    group_and_aggregate,
    apply_per_group,
    with_columns_no_pushdown,
    repartition_for_compute,
    union_by_name,
)
from gridcrest.functions.literals import literal
from gridcrest.functions.measures import Z_95
from gridcrest.functions.splines import Spline, tensor_entries, with_spline_bases
from gridcrest.solvers import smoothing
from gridcrest.solvers.significance import f_test_p_value

MIN_TRAINING_HOURS = 400

_DAYS_PER_WEEK = 7
_SCALED_TEMPERATURE_EXPR = "(temp_composite_c - min_temp_c) / IF(max_temp_c - min_temp_c > 1e-6, max_temp_c - min_temp_c, 1)"
_SCALED_HOUR_EXPR = "hr_local / 24"

SMOOTH_TERMS = {
    "temperature": (Spline("temp", _SCALED_TEMPERATURE_EXPR, 20),),
    "hour": (Spline("hour", _SCALED_HOUR_EXPR, 24, cyclic=True),),
    "day_of_year": (Spline("season", "(doy_local - 1) / 365", 30, cyclic=True),),
    "temperature_by_hour": (
        Spline("coarse_temp", _SCALED_TEMPERATURE_EXPR, 5),
        Spline("coarse_hour", _SCALED_HOUR_EXPR, 5, cyclic=True),
    ),
}
*_CURVES, _INTERACTION = SMOOTH_TERMS
_SPLINES = [margin for margins in SMOOTH_TERMS.values() for margin in margins]
_TERM_SIZES = {
    term: prod(margin.size for margin in margins)
    for term, margins in SMOOTH_TERMS.items()
}
# Number of design matrix columns, plus one for the response.
_AUGMENTED_MATRIX_WIDTH = _DAYS_PER_WEEK + sum(_TERM_SIZES.values()) + 1

_TERM_TYPE = "struct<coefficients: array<double>, covariance: array<double>, edf: double, test_df: int, f_stat: double>"
MODEL_SCHEMA = f"""
    n_train bigint, min_temp_c double, max_temp_c double, total_ss double, residual_ss double, edf double,
    converged boolean, intercept double, weekday_mw array<double>,
    {', '.join(f'{term} {_TERM_TYPE}' for term in SMOOTH_TERMS)}"""


def _with_covariates(hourly: DataFrame) -> DataFrame:
    return hourly.filter("temp_composite_c IS NOT NULL").selectExpr(
        "*", "dayofyear(date_local) AS doy_local"
    )


def _build_design_entries() -> list[tuple[str, str]]:
    """Build SQL expressions for the column index and value of each non-zero entry in a design matrix row."""
    entries, offset = [("dow_local - 1", "1D")], _DAYS_PER_WEEK
    for term, margins in SMOOTH_TERMS.items():
        entries += [
            (f"{offset} + {index}", value) for index, value in tensor_entries(margins)
        ]
        offset += _TERM_SIZES[term]
    return entries


def _compute_cross_products(year: pa.Table) -> list[dict]:
    """Compute ``[X y]' [X y]`` for one respondent-year, which has at most 8,784 rows."""

    def to_matrix(column: str) -> np.ndarray:
        return (
            year[column]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(year.num_rows, -1)
        )

    design = np.zeros((year.num_rows, _AUGMENTED_MATRIX_WIDTH))
    np.put_along_axis(design, to_matrix("indices"), to_matrix("entries"), axis=1)
    design[:, -1] = year["response"].to_numpy()
    return [{"products": (design.T @ design).ravel()}]


def _fit_respondent_model(years: pa.Table) -> list[dict]:
    """Fit one respondent's model from its yearly cross products."""
    yearly_products = (
        years.sort_by("year_local")["products"].combine_chunks().flatten().to_numpy()
    )
    products = yearly_products.reshape(
        -1, _AUGMENTED_MATRIX_WIDTH, _AUGMENTED_MATRIX_WIDTH
    ).sum(axis=0)
    fitted = smoothing.fit(products, _DAYS_PER_WEEK, list(SMOOTH_TERMS.values()))
    model = years.drop_columns("products").slice(0, 1).to_pylist()[0]
    model.update(
        {term: smooth._asdict() for term, smooth in zip(SMOOTH_TERMS, fitted.terms)},
        total_ss=products[-1, -1]
        - products[:_DAYS_PER_WEEK, -1].sum() ** 2 / model["n_train"],
        residual_ss=fitted.residual_ss,
        edf=fitted.edf,
        converged=fitted.converged,
        intercept=model["base_mw"] + fitted.intercept,
        weekday_mw=fitted.level_shifts,
    )
    return [model]


def fit(hourly: DataFrame, min_hours: int = MIN_TRAINING_HOURS) -> DataFrame:
    """Fit one model per respondent that has enough hours with both demand and temperature. ``hourly`` is read twice.

    The respondent's minimum demand is subtracted to keep the sums of squares well conditioned. A model whose smoothing
    parameters have not converged by the iteration limit is still returned, with ``converged`` set to false.
    """
    hours = (
        _with_covariates(hourly)
        .filter("demand_mw IS NOT NULL")
        .selectExpr("*", "year(date_local) AS year_local")
    )
    respondent_stats = group_and_aggregate(
        hours,
        ["respondent"],
        "count(*) AS n_train",
        "min(temp_composite_c) AS min_temp_c",
        "max(temp_composite_c) AS max_temp_c",
        "min(demand_mw) AS base_mw",
    ).filter(f"n_train >= {min_hours}")

    # Include the respondent's statistics in the grouping key so they carry through to the model row.
    group_keys = [*respondent_stats.columns, "year_local"]
    # Shuffle and sort the narrow hourly rows before building the wide design rows.
    training = repartition_for_compute(
        hours.join(respondent_stats, "respondent"), "respondent", "year_local"
    )
    training = training.sortWithinPartitions(*group_keys, "ts_utc")
    indices, entries = zip(*_build_design_entries())
    design = with_spline_bases(training, _SPLINES).selectExpr(
        *group_keys,
        f"array({', '.join(indices)}) AS indices",
        f"array({', '.join(entries)}) AS entries",
        "demand_mw - base_mw AS response",
    )
    products = apply_per_group(
        design, group_keys, _compute_cross_products, "products array<double>"
    )
    return apply_per_group(
        repartition_for_compute(products, "respondent"),
        ["respondent"],
        _fit_respondent_model,
        MODEL_SCHEMA,
    )


def _build_effect_expr(term: str) -> str:
    return " + ".join(
        f"{term}.coefficients[{index}] * {value}"
        for index, value in tensor_entries(SMOOTH_TERMS[term])
    )


def predict(hourly: DataFrame, models: DataFrame) -> DataFrame:
    """Add the ``pred_gam`` column, dropping hours that have no temperature or no model.

    A single expression for all terms would generate a method too large for the JVM to compile. The main effects are
    therefore summed first with ``aggregate``, which ends the codegen stage, and the interaction is added in the next.
    """
    hours = _with_covariates(hourly).join(models, "respondent")
    hours = with_spline_bases(
        hours, [margin for term in _CURVES for margin in SMOOTH_TERMS[term]]
    )
    hours = with_columns_no_pushdown(
        hours,
        effects=f"array(weekday_mw[dow_local - 1], {', '.join(map(_build_effect_expr, _CURVES))})",
    )
    hours = with_columns_no_pushdown(
        hours,
        additive_mw="aggregate(effects, intercept, (total, effect) -> total + effect)",
    )
    return with_spline_bases(hours, SMOOTH_TERMS[_INTERACTION]).selectExpr(
        *hourly.columns,
        f"additive_mw + ({_build_effect_expr(_INTERACTION)}) AS pred_gam",
    )


def summarize_fit(models: DataFrame) -> DataFrame:
    """Return each model's in-sample goodness of fit and effective degrees of freedom."""
    return models.selectExpr(
        "respondent",
        "n_train",
        "total_ss",
        "residual_ss",
        "edf",
        "1 - try_divide(residual_ss, total_ss) AS deviance_explained",
        "1 - try_divide(residual_ss, total_ss) * (n_train - 1) / (n_train - edf) AS adj_r2",
    )


# Covariate values at which each term is evaluated.
_TEMPERATURE_GRID_EXPR = "filter(sequence(int(floor(min_temp_c)), int(ceil(max_temp_c))), c -> c >= min_temp_c AND c <= max_temp_c)"
_TERM_GRIDS = {
    "temperature": {"temp_composite_c": _TEMPERATURE_GRID_EXPR},
    "hour": {"hr_local": "sequence(0, 24)"},
    "day_of_year": {"doy_local": "sequence(1, 366)"},
    "temperature_by_hour": {
        "temp_composite_c": _TEMPERATURE_GRID_EXPR,
        "hr_local": "sequence(0, 23)",
    },
}


def _evaluate_on_grid(models: DataFrame, term: str, *extra_exprs: str) -> DataFrame:
    """Evaluate a term's ``effect_mw`` at every point of its grid, with ``x`` as its first covariate."""
    points = models
    for covariate, grid_expr in _TERM_GRIDS[term].items():
        points = points.selectExpr("*", f"explode({grid_expr}) AS {covariate}")
    return with_spline_bases(points, SMOOTH_TERMS[term]).selectExpr(
        "respondent",
        f"{literal(term)} AS term",
        f"{next(iter(_TERM_GRIDS[term]))} AS x",
        f"{_build_effect_expr(term)} AS effect_mw",
        *extra_exprs,
    )


def compute_partial_effects(models: DataFrame) -> DataFrame:
    """Return each model's partial effects for temperature, hour, day of year and weekday, each centered on zero."""
    curves = [_evaluate_on_grid(models, term) for term in _CURVES]
    weekdays = models.selectExpr(
        "respondent", "posexplode(weekday_mw) AS (day, effect_mw)"
    ).selectExpr("respondent", "'weekday' AS term", "day + 1 AS x", "effect_mw")
    return union_by_name(*curves, weekdays)


def compute_confidence_bands(models: DataFrame) -> DataFrame:
    """Return every smooth term with its pointwise 95% band. The interaction is a surface over ``x`` and ``at_hour``."""

    def compute_standard_errors(term: str) -> DataFrame:
        basis_structs = ", ".join(
            f"struct({index} AS i, {value} AS b)"
            for index, value in tensor_entries(SMOOTH_TERMS[term])
        )
        at_hour_expr = "hr_local" if term == _INTERACTION else "int(NULL)"
        return _evaluate_on_grid(
            models,
            term,
            f"{at_hour_expr} AS at_hour",
            f"array({basis_structs}) AS cells",
            f"{term}.covariance AS covariance",
        ).selectExpr(
            "respondent",
            "term",
            "x",
            "at_hour",
            "effect_mw",
            f"""sqrt(greatest(0, aggregate(cells, 0D, (outer_sum, r) -> outer_sum + r.b * aggregate(
                    cells, 0D, (total, c) -> total + c.b * covariance[r.i * {_TERM_SIZES[term]} + c.i])))) AS se_mw""",
        )

    return union_by_name(*map(compute_standard_errors, SMOOTH_TERMS)).selectExpr(
        "*",
        f"effect_mw - {literal(Z_95)} * se_mw AS lower_mw",
        f"effect_mw + {literal(Z_95)} * se_mw AS upper_mw",
    )


def compute_term_significance(models: DataFrame) -> DataFrame:
    """Return each smooth term's degrees of freedom, F-test against a zero effect, and confidence ``band``.

    Like the fit, these assume independent residuals. Hourly residuals are autocorrelated, so results are optimistic.
    """
    stack_args = ", ".join(
        f"{literal(term)}, {term}.edf, {term}.test_df, {term}.f_stat"
        for term in SMOOTH_TERMS
    )
    f_tests = models.selectExpr(
        "respondent",
        f"stack({len(SMOOTH_TERMS)}, {stack_args}) AS (term, term_edf, test_df, f_stat)",
        "n_train - edf AS residual_df",
    ).withColumnRenamed("term_edf", "edf")
    bands = group_and_aggregate(
        compute_confidence_bands(models),
        ["respondent", "term"],
        "avg(upper_mw - lower_mw) AS mean_band_width_mw",
        "sort_array(collect_list(struct(x, at_hour, effect_mw, lower_mw, upper_mw))) AS band",
    )
    p_value = f_test_p_value(col("f_stat"), col("test_df"), col("residual_df"))
    return f_tests.withColumn("p_value", p_value).join(
        bands, ["respondent", "term"], "left"
    )
