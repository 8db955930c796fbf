"""Tests that single-precision penalty selection yields the same penalties and models as double precision."""

import numpy as np
import pytest

from gridcrest.solvers import ridge


def make_classification_data(
    noise: float = 0.5, peak_days: int = 30
) -> tuple[np.ndarray, np.ndarray]:
    """Generate labels and eight variants of heavy-tailed features, two nearly collinear and one constant."""
    rng = np.random.default_rng(5)
    x = np.repeat(rng.standard_t(3, size=(1, 300, 5)), 8, axis=0)
    x[:, :, 1] += 0.3 * rng.normal(size=(8, 300))
    x[:, :, 3], x[:, :, 4] = 120_000 + x[:, :, 0] + 1e-4 * x[:, :, 3], 1
    x = x[:, np.argsort(x[0, :, 0] + x[0, :, 1] + noise * rng.normal(size=300))]
    return x, np.repeat([0.0, 1.0], [300 - peak_days, peak_days])


def assert_same_models(x: np.ndarray, y: np.ndarray) -> None:
    actual = ridge.choose(x, y)
    expected = ridge.cross_validate(x, y)
    assert actual.chosen_step.tolist() == expected.chosen_step.tolist()
    np.testing.assert_allclose(actual.weights, expected.weights, atol=1e-8)
    np.testing.assert_allclose(actual.intercept, expected.intercept, rtol=1e-8)


@pytest.mark.parametrize(
    "noise, peak_days", [(0, 30), (0.5, 30), (0.5, 5), (2, 30), (100, 30), (100, 5)]
)
def test_selected_penalty_and_model_match_full_regularization_path(noise, peak_days):
    assert_same_models(*make_classification_data(noise, peak_days))


def test_most_row_operations_use_single_precision(monkeypatch):
    original_exp = np.exp
    sizes_by_dtype = {"float32": [], "float64": []}
    monkeypatch.setattr(
        np,
        "exp",
        lambda x, **kwargs: sizes_by_dtype[x.dtype.name].append(x.size)
        or original_exp(x, **kwargs),
    )
    ridge.choose(*make_classification_data())
    assert sum(sizes_by_dtype["float64"]) < sum(sizes_by_dtype["float32"]) / 4


@pytest.mark.parametrize(
    "flaw", [{"last_newton_step": 10, "clearance": 1}, {"last_newton_step": 0}]
)
def test_ambiguous_or_unconverged_search_falls_back_to_double_precision(
    monkeypatch, flaw
):
    monkeypatch.setattr(ridge, "_ROUGH", ridge._ROUGH._replace(**flaw))
    x, y = make_classification_data()
    np.testing.assert_array_equal(
        ridge.choose(x, y).cv_deviances, ridge.cross_validate(x, y, False).cv_deviances
    )
    assert_same_models(x, y)
