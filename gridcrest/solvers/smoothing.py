"""Penalised least squares for an additive model, using only its cross products (Wood, Goude and Shaw 2015).

The design matrix has one indicator column per factor level, followed by one block of B-spline columns per smooth term.
Smoothing parameters are selected by restricted maximum likelihood (REML), with the updates of Wood and Fasiolo (2017).
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

from gridcrest.functions.splines import Spline

_MAX_UPDATES = 200
_SMOOTHING_PARAM_RANGE = (1e-4, 1e8)

# Keeps the system non-singular when the training data lacks a level or has a constant covariate; that effect is then 0.
_JITTER = 1e-7


class TermFit(NamedTuple):
    """A fitted smooth term in its B-spline basis, with a Wald test of whether it is zero."""

    coefficients: list[float]
    covariance: list[float]
    edf: float
    test_df: int
    f_stat: float | None


class AdditiveFit(NamedTuple):
    intercept: float
    level_shifts: list[float]
    terms: list[TermFit]
    residual_ss: float
    edf: float
    converged: bool


def _build_roughness_penalty(margin: Spline) -> np.ndarray:
    """Build the penalty matrix on second differences of adjacent coefficients."""
    identity = np.eye(margin.size)
    differences = np.diff(
        np.vstack([identity, identity[:2]]) if margin.cyclic else identity, 2, axis=0
    )
    return differences.T @ differences


def _build_centred_basis(
    margins: Sequence[Spline], column_sums: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a coefficient basis that constrains each margin to zero mean, and each margin's penalty in that basis.

    Centring every margin also excludes the main effects from an interaction.
    """
    axes = range(len(margins))
    sums = column_sums.reshape([margin.size for margin in margins])
    bases = [
        np.linalg.svd(sums.sum(axis=tuple(set(axes) - {axis}))[None])[2][1:].T
        for axis in axes
    ]
    roughness = [
        basis.T @ _build_roughness_penalty(margin) @ basis
        for basis, margin in zip(bases, margins)
    ]
    penalties = [
        reduce(
            np.kron,
            [roughness[i] if i == axis else np.eye(len(roughness[i])) for i in axes],
        )
        for axis in axes
    ]
    return reduce(np.kron, bases), penalties


def _sizes_to_slices(sizes: Sequence[int]) -> list[slice]:
    return [slice(end - size, end) for size, end in zip(sizes, np.cumsum(sizes))]


def _wald_statistic(
    gram: np.ndarray, beta: np.ndarray, covariance: np.ndarray, rank: int
) -> float | None:
    """Return the F statistic of a term's fitted values along their ``rank`` highest-variance directions (Wood 2013)."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    gram_root = np.sqrt(np.maximum(eigenvalues, 0))[:, None] * eigenvectors.T
    variances, directions = np.linalg.eigh(gram_root @ covariance @ gram_root.T)
    if eigenvalues[-1] < _JITTER or variances[-rank] <= 0:
        return None
    return float(
        ((directions[:, -rank:].T @ gram_root @ beta) ** 2 / variances[-rank:]).mean()
    )


def fit(
    cross_products: np.ndarray, n_levels: int, terms: Sequence[Sequence[Spline]]
) -> AdditiveFit:
    """Fit the model from ``[X y]' [X y]``. Level shifts are relative to the factor's first level."""
    column_sums = cross_products[:n_levels, :-1].sum(axis=0)
    n_rows = column_sums[:n_levels].sum()
    raw_spans = _sizes_to_slices(
        [n_levels] + [np.prod([margin.size for margin in margins]) for margins in terms]
    )
    centred = [
        _build_centred_basis(margins, column_sums[span])
        for margins, span in zip(terms, raw_spans[1:])
    ]
    bases = [np.column_stack([np.ones(n_levels), np.eye(n_levels)[:, 1:]])] + [
        basis for basis, _ in centred
    ]
    free_spans = _sizes_to_slices([basis.shape[1] for basis in bases])

    constraint_basis = np.zeros((raw_spans[-1].stop, free_spans[-1].stop))
    for basis, raw_span, free_span in zip(bases, raw_spans, free_spans):
        constraint_basis[raw_span, free_span] = basis
    gram = constraint_basis.T @ cross_products[:-1, :-1] @ constraint_basis
    moments = constraint_basis.T @ cross_products[:-1, -1]
    penalties = [
        (span, penalty)
        for span, (_, term_penalties) in zip(free_spans[1:], centred)
        for penalty in term_penalties
    ]

    lambdas = np.ones(len(penalties))
    previous_edf = np.inf
    for _ in range(_MAX_UPDATES):
        total_penalty = np.diag(np.r_[0, np.full(len(gram) - 1, _JITTER)])
        for weight, (span, penalty) in zip(lambdas, penalties):
            total_penalty[span, span] += weight * penalty
        inverse = np.linalg.inv(gram + total_penalty)
        beta = np.linalg.solve(gram + total_penalty, moments)
        edf = (inverse * gram).sum(axis=1)
        residual_ss = max(
            cross_products[-1, -1] - beta @ (2 * moments - gram @ beta), 0.0
        )
        residual_var = residual_ss / (n_rows - edf.sum())
        if converged := bool(np.abs(edf - previous_edf).sum() < 1e-3):
            break
        previous_edf = edf
        for i, (span, penalty) in enumerate(penalties):
            trace_diff = (
                (np.linalg.inv(total_penalty[span, span]) - inverse[span, span])
                * penalty
            ).sum()
            roughness = max(beta[span] @ penalty @ beta[span], 1e-100)
            lambdas[i] = np.clip(
                lambdas[i] * np.clip(residual_var * trace_diff / roughness, 0.01, 100),
                *_SMOOTHING_PARAM_RANGE,
            )

    def build_term_fit(basis: np.ndarray, span: slice) -> TermFit:
        covariance = residual_var * inverse[span, span]
        rank = max(1, round(edf[span].sum()))
        return TermFit(
            (basis @ beta[span]).tolist(),
            (basis @ covariance @ basis.T).ravel().tolist(),
            float(edf[span].sum()),
            rank,
            _wald_statistic(gram[span, span], beta[span], covariance, rank),
        )

    fitted_terms = [
        build_term_fit(basis, span) for basis, span in zip(bases[1:], free_spans[1:])
    ]
    shifts = [0.0, *beta[1:n_levels].tolist()]
    return AdditiveFit(
        float(beta[0]),
        shifts,
        fitted_terms,
        float(residual_ss),
        max(float(edf.sum()), 1.0),
        converged,
    )
