"""Tail probabilities of test statistics, for which Spark has no built-in function."""

import math

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from gridcrest.solvers import ConvergenceError

_MAX_TERMS = 10_000
_TINY = 1e-300


def _incomplete_beta(odds: float, a: float, b: float) -> float:
    """Evaluate the regularised incomplete beta function at ``x = odds / (1 + odds)``, for x up to about a / (a + b).

    Uses the continued fraction in Abramowitz and Stegun 26.5.8. Passing odds keeps both x and 1 - x at full precision.
    """
    x = odds / (1 + odds)
    fraction, lentz_c, lentz_d = 1.0, 1.0, 0.0
    for term in range(1, _MAX_TERMS):
        m = term // 2
        numerator = (
            x
            * (-(a + m) * (a + b + m) if term % 2 else m * (b - m))
            / ((a + term - 1) * (a + term))
        )
        lentz_c = (1 + numerator / lentz_c) or _TINY
        lentz_d = 1 / ((1 + numerator * lentz_d) or _TINY)
        fraction *= lentz_c * lentz_d
        if abs(lentz_c * lentz_d - 1) < 1e-15:
            break
    else:
        raise ConvergenceError(
            f"The incomplete beta function did not converge in {_MAX_TERMS} terms."
        )
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(-a * math.log1p(1 / odds) - b * math.log1p(odds) - log_beta) / (
        a * fraction
    )


def f_survival(statistic: float, numerator_df: float, denominator_df: float) -> float:
    """Return the probability that an F-distributed value exceeds the statistic."""
    a, b = numerator_df / 2, denominator_df / 2
    odds = statistic * a / b
    if odds < _TINY:
        return 1.0
    return (
        1 - _incomplete_beta(odds, a, b)
        if odds < (a + 1) / (b + 1)
        else _incomplete_beta(1 / odds, b, a)
    )


def f_test_p_value(
    statistic: Column, numerator_df: Column, denominator_df: Column
) -> Column:
    """Apply ``f_survival`` as a UDF, giving null if any argument is null. Use on one row per test, not per observation."""

    @arrow_udf("double")
    def p_value(
        statistics: pa.Array, numerator_dfs: pa.Array, denominator_dfs: pa.Array
    ) -> pa.Array:
        test_args = zip(
            statistics.to_pylist(),
            numerator_dfs.to_pylist(),
            denominator_dfs.to_pylist(),
        )
        return pa.array(
            [None if None in args else f_survival(*args) for args in test_args],
            pa.float64(),
        )

    return p_value(statistic, numerator_df, denominator_df)
