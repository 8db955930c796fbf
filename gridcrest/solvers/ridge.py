"""Ridge logistic regression along a cross-validated regularisation path (Friedman, Hastie and Tibshirani 2010).

The objective is mean log-loss plus ``penalty / 2`` times the squared weights of standardised features. Re-standardising
a subset only rescales its penalty by each feature's variance in that subset, so all cross-validation fits can share
one design matrix, and their Newton steps are batched as matrix products.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from gridcrest.solvers import ConvergenceError

PATH_STEPS = 100
CV_FOLDS = 10

# The path starts at this multiple of the null model's largest gradient, and ends at this fraction of its first penalty.
FIRST_PENALTY_FACTOR = 1_000
MIN_PENALTY_RATIO = 1e-4
_PENALTY_RATIOS = MIN_PENALTY_RATIO ** np.linspace(0, 1, PATH_STEPS)

_MAX_NEWTON_STEPS = 100

# Coefficients vary evenly with log1p(_CURVATURE_TOLERANCE / penalty ratio), so warm starts extrapolate on that scale.
_CURVATURE_TOLERANCE = 0.003

# The path is solved in reverse. Its end is warm-started from the null model with one Newton step at each of these.
_WARM_START_STEPS = range(59, PATH_STEPS - 1, 10)


class _PrecisionConfig(NamedTuple):
    """Numerical precision and tolerances for solving a path.

    The error after a Newton step is about the square of the step size. Deviances count as different only if they differ
    by more than ``clearance``, which is far larger than their numerical error.
    """

    dtype: type
    last_newton_step: float
    extrapolated_from: int
    clearance: float


_HIGH_PRECISION = _PrecisionConfig(np.float64, 3e-5, 9, 1e-6)
_ROUGH = _PrecisionConfig(np.float32, 1e-2, 3, 1e-5)


class RidgePath(NamedTuple):
    """The regularisation path and the selected model, in original feature units, for each feature variant.

    The standardised ``coefficients`` are indexed by step, fit and column, and are NaN at steps skipped by early stopping.
    """

    penalties: np.ndarray
    cv_deviances: np.ndarray
    cv_errors: np.ndarray
    chosen_step: np.ndarray
    intercept: np.ndarray
    weights: np.ndarray
    coefficients: np.ndarray


def _compute_extrapolation_weights(nodes: np.ndarray, target: float) -> np.ndarray:
    """Return the Lagrange weights that extrapolate a polynomial from its values at ``nodes`` to ``target``."""
    diffs = nodes[:, None] - nodes
    np.fill_diagonal(diffs, target - nodes)
    return ((target - nodes) / diffs).prod(axis=1)


def _compute_penalty_scales(design: np.ndarray, row_weights: np.ndarray) -> np.ndarray:
    """Return each fit's penalty multipliers. Any positive one keeps a constant feature at 0; intercepts are unpenalised."""
    variance = row_weights @ design**2 - (row_weights @ design) ** 2
    variance[variance < 1e-12] = 1
    variance[:, :, 0] = 0
    return variance


def _make_newton_step(
    design: np.ndarray,
    labels: np.ndarray,
    row_weights: np.ndarray,
    variance: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], float]:
    """Build a function that applies one Newton step to all fits in place and returns the largest step size.

    Each fit uses its variant's penalty. Per-row computations use the dtype of ``design``.
    """
    n_variants, n_rows, n_cols = design.shape
    columns = np.ascontiguousarray(design.mT)
    left, right = np.triu_indices(n_cols)
    products = np.ascontiguousarray((columns[:, left] * columns[:, right]).mT)
    pair_index = np.empty((n_cols, n_cols), dtype=int)
    pair_index[left, right] = pair_index[right, left] = np.arange(len(left))
    observed = (row_weights * labels) @ design
    design, row_weights = np.ascontiguousarray(design), row_weights.astype(design.dtype)
    probs, weighted = np.empty((2, n_variants, len(row_weights), n_rows), design.dtype)

    def step(beta: np.ndarray, penalty: np.ndarray) -> float:
        ridge = np.maximum(penalty, 1e-12)[:, None, None] * variance
        np.exp(np.matmul(-beta.astype(design.dtype), columns, out=probs), out=probs)
        np.divide(1, np.add(probs, 1, out=probs), out=probs)
        gradient = (
            np.multiply(probs, row_weights, out=weighted) @ design
            - observed
            + ridge * beta
        )
        hessian = (
            np.multiply(weighted, np.subtract(1, probs, out=probs), out=weighted)
            @ products
        )
        hessian[:, :, pair_index.diagonal()] += ridge
        delta = np.linalg.solve(hessian.take(pair_index, axis=2), gradient[..., None])[
            ..., 0
        ]
        step_size = np.abs(delta).max(axis=2, keepdims=True)
        beta -= delta / np.maximum(step_size, 1)
        return step_size.max()

    return step


def _iterate_to_convergence(
    step: Callable, beta: np.ndarray, penalty: np.ndarray, precision: _PrecisionConfig
) -> None:
    if not any(
        step(beta, penalty) < precision.last_newton_step
        for _ in range(_MAX_NEWTON_STEPS)
    ):
        raise ConvergenceError(
            f"A ridge fit did not converge in {_MAX_NEWTON_STEPS} Newton steps."
        )


def _solve_path(
    design: np.ndarray,
    labels: np.ndarray,
    row_weights: np.ndarray,
    variance: np.ndarray,
    penalties: np.ndarray,
    reference_path: np.ndarray | None,
    precision: _PrecisionConfig,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each step's index and coefficients (by variant, fit and column), in order of increasing penalty.

    ``row_weights`` has one row per fit. Each step is warm-started by polynomial extrapolation from the previous ones, so
    one Newton step usually suffices. ``reference_path`` is the path of a similar problem; its extrapolation error is
    added to the warm start as a correction.
    """
    newton_step = _make_newton_step(design, labels, row_weights, variance)
    nodes = np.log1p(_CURVATURE_TOLERANCE / _PENALTY_RATIOS)
    path = np.zeros((PATH_STEPS, *variance.shape))
    if reference_path is None:
        path[-1, :, :, 0] = -np.log(1 / (row_weights @ labels) - 1)
        for i in _WARM_START_STEPS:
            newton_step(path[-1], penalties[:, i])
    for i in reversed(range(PATH_STEPS)):
        recent = slice(i + 1, i + 1 + precision.extrapolated_from)
        lagrange_weights = _compute_extrapolation_weights(nodes[recent], nodes[i])
        path[i] += np.tensordot(lagrange_weights, path[recent], 1)
        if reference_path is not None and not np.isnan(reference_path[i]).any():
            path[i] += reference_path[i] - np.tensordot(
                lagrange_weights, reference_path[recent], 1
            )
        _iterate_to_convergence(newton_step, path[i], penalties[:, i], precision)
        yield i, path[i]


def _compute_deviance_lower_bounds(
    signed_design: np.ndarray,
    margins: np.ndarray,
    fold_weights: np.ndarray,
    beta: np.ndarray,
    variance: np.ndarray,
) -> np.ndarray:
    """Return a lower bound, by variant and fold, on the held-out deviance at all penalties above that of ``beta``.

    The gradient of the loss is monotone, so the weights for every larger penalty lie in the ball whose diameter runs
    from 0 to the current weights (Shibagaki et al. 2015). For any q from 0 to 1, a row's log-loss is at least q times
    its margin plus the entropy of q (Fenchel's inequality). That bound is linear in the weights, so its minimum over the
    ball has a closed form. Here q is the predicted probability of the wrong label, scaled down until both classes have
    the same total, which cancels the unpenalised intercept.
    """
    fold = fold_weights.argmax(axis=1)
    is_negative = signed_design[:, :, 0] > 0
    q, tiny = 1 / (1 + np.exp(-margins)), np.finfo(margins.dtype).tiny
    neg_total, pos_total = (
        (q * mask @ fold_weights)[:, fold] for mask in (is_negative, ~is_negative)
    )
    q *= np.minimum(neg_total, pos_total) / np.maximum(
        np.where(is_negative, neg_total, pos_total), tiny
    )
    entropy = (
        -sum(prob * np.log(np.maximum(prob, tiny)) for prob in (q, 1 - q))
        @ fold_weights
    )
    slope = ((q[:, None] * signed_design.mT[:, 1:]) @ fold_weights).mT
    weights = beta[:, :CV_FOLDS, 1:]
    variance = variance[:, :CV_FOLDS, 1:]
    norm_product = np.sqrt(
        (weights**2 * variance).sum(axis=2) * (slope**2 / variance).sum(axis=2)
    )
    return 2 * np.maximum(
        entropy + ((weights * slope).sum(axis=2) - norm_product) / 2, 0
    )


def _search_penalty_path(
    features: np.ndarray,
    labels: np.ndarray,
    whole_path: bool,
    like: RidgePath | None,
    precision: _PrecisionConfig,
) -> tuple[RidgePath, np.ndarray]:
    """Return the path at the given precision, and a mask of the variants whose selected penalty is ambiguous.

    A selection is ambiguous if errors up to ``precision.clearance`` could change it. The selected models themselves are
    always solved at high precision.
    """
    n_variants, n_rows, _ = features.shape
    columns = np.ascontiguousarray(features.mT)
    centre = columns.mean(axis=2)
    scale = np.where(np.ptp(columns, axis=2) > 0, columns.std(axis=2), np.inf)
    standardised = (columns - centre[..., None]) / scale[..., None]
    design = np.concatenate([np.ones((n_variants, 1, n_rows)), standardised], axis=1).mT
    signed_design = (design * (1 - 2 * labels)[:, None]).astype(precision.dtype)

    max_gradient = np.abs(standardised @ (labels - labels.mean())).max(axis=1) / n_rows
    penalties = np.outer(FIRST_PENALTY_FACTOR * max_gradient, _PENALTY_RATIOS)

    # One fit per held-out fold, plus a final fit on all rows.
    fold = np.arange(n_rows) % CV_FOLDS
    train_mask = fold != np.arange(CV_FOLDS + 1)[:, None]
    row_weights = train_mask / train_mask.sum(axis=1, keepdims=True)
    fold_fractions = np.bincount(fold) / n_rows
    fold_weights = (~train_mask[:-1].T / np.bincount(fold)).astype(
        precision.dtype, order="C"
    )
    variance = _compute_penalty_scales(design, row_weights)
    held_out = fold * n_rows + np.arange(n_rows)

    variant_idx = np.arange(n_variants)
    deviance, std_error = np.full((2, n_variants, PATH_STEPS), np.inf)
    coefs = np.full((n_variants, PATH_STEPS, CV_FOLDS + 1, design.shape[2]), np.nan)
    reference_path = like.coefficients.mean(axis=0) if like else None
    steps = _solve_path(
        design.astype(precision.dtype),
        labels,
        row_weights,
        variance,
        penalties,
        reference_path,
        precision,
    )
    with np.errstate(over="ignore"):
        for i, beta in steps:
            margins = (
                (beta.astype(precision.dtype) @ signed_design.mT)
                .reshape(n_variants, -1)
                .take(held_out, axis=1)
            )
            fold_deviances = (
                2
                * (np.maximum(margins, 0) + np.log(1 + np.exp(-np.abs(margins))))
                @ fold_weights
            )
            coefs[:, i], deviance[:, i] = beta, fold_deviances @ fold_fractions
            std_error[:, i] = np.sqrt(
                (fold_deviances - deviance[:, i, None]) ** 2
                @ fold_fractions
                / (CV_FOLDS - 1)
            )
            is_near_min = (
                deviance <= deviance.min(axis=1, keepdims=True) + precision.clearance
            )
            max_threshold = (
                np.where(is_near_min, deviance + std_error, 0).max(axis=1)
                + precision.clearance
            )
            if not whole_path and (deviance[:, i] > max_threshold).all():
                lower_bound = (
                    _compute_deviance_lower_bounds(
                        signed_design, margins, fold_weights, beta, variance
                    )
                    @ fold_fractions
                )
                if (lower_bound > max_threshold).all():
                    break

    one_se_threshold = (deviance + std_error)[variant_idx, deviance.argmin(axis=1)]
    min_threshold = (
        np.where(is_near_min, deviance + std_error, np.inf).min(axis=1)
        - precision.clearance
    )
    chosen, earliest = (
        (deviance <= limit[:, None]).argmax(axis=1)
        for limit in (one_se_threshold, max_threshold)
    )

    beta = coefs[variant_idx, chosen, -1]
    newton_step = _make_newton_step(design, labels, row_weights[-1:], variance[:, -1:])
    with np.errstate(over="ignore"):
        _iterate_to_convergence(
            newton_step, beta[:, None], penalties[variant_idx, chosen], _HIGH_PRECISION
        )
    weights = beta[:, 1:] / scale
    intercept = beta[:, 0] - (weights * centre).sum(axis=1)
    path = RidgePath(penalties, deviance, std_error, chosen, intercept, weights, coefs)
    return path, deviance[variant_idx, earliest] > min_threshold


def cross_validate(
    features: np.ndarray,
    labels: np.ndarray,
    whole_path: bool = True,
    like: RidgePath | None = None,
) -> RidgePath:
    """Fit ``features``, shaped (variant, row, feature), at the largest penalty within one standard error of the best.

    Rows are assigned to folds round-robin, so sorting them by label gives stratified folds. If ``whole_path`` is False,
    the search stops early once all larger penalties are proven to lie beyond that standard error. The selected penalty
    and model are the same; skipped steps have an infinite deviance. ``like`` is a result for other variants of the same
    rows, used only as a warm start.
    """
    return _search_penalty_path(features, labels, whole_path, like, _HIGH_PRECISION)[0]


def choose(
    features: np.ndarray, labels: np.ndarray, like: RidgePath | None = None
) -> RidgePath:
    """Select the same penalties and models as ``cross_validate``, but only approximate the rest of the path.

    Deviances are only compared, and single precision resolves nearly every comparison at a fraction of the cost.
    Ambiguous variants are rerun in double precision, as are all variants if the single-precision solve fails.
    """
    try:
        path, is_ambiguous = _search_penalty_path(features, labels, False, like, _ROUGH)
    except (ConvergenceError, np.linalg.LinAlgError):
        return cross_validate(features, labels, False, like)
    if is_ambiguous.any():
        for approximate, precise in zip(
            path, cross_validate(features[is_ambiguous], labels, False)
        ):
            approximate[is_ambiguous] = precise
    return path
