"""Tests for the seasonal naive baseline, the additive demand model and forecast comparison statistics."""

import math
from datetime import datetime, timedelta
from statistics import mean

import numpy as np
import pytest

from gridcrest.functions.splines import Spline
from gridcrest.operators import additive
from gridcrest.plans import forecasts
from gridcrest.plans.dataset import Dataset, Options
from gridcrest.solvers import ConvergenceError, significance, smoothing
from gridcrest.solvers.significance import f_survival
from gridcrest.sources.warehouse import DEMAND_MODELS
from tests.brute_force import models as plain
from tests.support import (
    assert_close,
    assert_same_rows,
    group_by_key,
    make_df,
    collect_dicts,
    collect_tuples,
)

HOURLY_SCHEMA = """
    respondent string, ts_utc timestamp_ntz, ts_local timestamp_ntz, date_local date, hr_local int, dow_local int,
    temp_composite_c double, demand_mw double, forecast_mw double, pred_naive double"""

TRUE_EFFECTS = {
    "temperature": lambda x: 40 * (x - 15) ** 2,
    "hour": lambda x: -9000 * math.cos(2 * math.pi * x / 24),
    "day_of_year": lambda x: 4000 * math.sin(4 * math.pi * (x - 1) / 365),
    "weekday": lambda x: -5000 * (x >= 6),
}


def make_hourly_row(respondent, timestamp, **values):
    calendar = {
        "date_local": timestamp.date(),
        "hr_local": timestamp.hour,
        "dow_local": timestamp.isoweekday(),
    }
    return (
        {"respondent": respondent, "ts_utc": timestamp, "ts_local": timestamp}
        | calendar
        | values
    )


def get_covariates(hour):
    values = (
        hour["temp_composite_c"],
        hour["hr_local"],
        hour["date_local"].timetuple().tm_yday,
        hour["dow_local"],
    )
    return dict(zip(TRUE_EFFECTS, values))


def make_synthetic_hours(respondent, year, interaction=0.0, every=2):
    rng, hours = np.random.default_rng(year), []
    for i in range(0, 8760, every):
        timestamp = datetime(year, 1, 1) + timedelta(hours=i + i // 24 % every)
        hour = make_hourly_row(
            respondent, timestamp, temp_composite_c=rng.uniform(-5, 35)
        )
        interaction_mw = (
            interaction
            * (hour["temp_composite_c"] - 15)
            * math.sin(2 * math.pi * hour["hr_local"] / 24)
        )
        true_mw = (
            80_000
            + interaction_mw
            + sum(TRUE_EFFECTS[term](x) for term, x in get_covariates(hour).items())
        )
        hours.append(
            hour | {"forecast_mw": true_mw, "demand_mw": true_mw + rng.normal(0, 500)}
        )
    return hours


def mean_forecast_error(hours, pred_col):
    errors = [
        100 * abs(hour[pred_col] / hour["demand_mw"] - 1)
        for hour in hours
        if hour[pred_col] is not None
    ]
    return mean(errors) if errors else None


@pytest.fixture(scope="module")
def models(spark):
    """Fit models for synthetic respondents, including some with sparse or degenerate training data."""
    sparse = make_synthetic_hours("", 2021, every=6)
    training = (
        make_synthetic_hours("plain", 2021)
        + make_synthetic_hours("plain", 2022)
        + make_synthetic_hours("joint", 2022, 150)
    )
    training += [hour | {"respondent": "flat", "demand_mw": 61234.5} for hour in sparse]
    training += [
        hour | {"respondent": "one temperature", "temp_composite_c": 20.5}
        for hour in sparse
    ]
    training += [
        hour | {"respondent": "no Monday"}
        for hour in sparse
        if hour["dow_local"] not in (1, 3)
    ]
    training += [hour | {"respondent": "too short"} for hour in sparse[:399]]
    training += [
        hour | {"respondent": "too short", "demand_mw": None} for hour in sparse[399:]
    ]
    return additive.fit(make_df(spark, HOURLY_SCHEMA, training)).cache()


def test_fit_recovers_true_partial_effects(models):
    for term, points in group_by_key(
        collect_dicts(
            additive.compute_partial_effects(models.filter("respondent = 'plain'"))
        ),
        "term",
    ).items():
        errors = np.array(
            [point["effect_mw"] - TRUE_EFFECTS[term](point["x"]) for point in points]
        )
        assert np.abs(errors - errors.mean()).max() < 150, term


def test_holdout_error_is_near_noise_floor(spark, models):
    holdout_df = make_df(
        spark,
        HOURLY_SCHEMA,
        make_synthetic_hours("plain", 2023) + make_synthetic_hours("joint", 2023, 150),
    )
    for hours in group_by_key(
        collect_dicts(additive.predict(holdout_df, models)), "respondent"
    ).values():
        assert np.std([hour["pred_gam"] - hour["forecast_mw"] for hour in hours]) < 100
        assert mean_forecast_error(hours, "pred_gam") < 1.05 * mean_forecast_error(
            hours, "forecast_mw"
        )


def test_only_true_effects_are_significant_and_confidence_bands_cover_them(models):
    term_tests = {
        (row["respondent"], row["term"]): row
        for row in collect_dicts(additive.compute_term_significance(models))
    }
    assert all(
        term_tests["plain", term]["p_value"] < 1e-12
        for term in ("temperature", "hour", "day_of_year")
    )
    assert term_tests["joint", "temperature_by_hour"]["p_value"] < 1e-12
    assert term_tests["plain", "temperature_by_hour"]["p_value"] > 0.01
    band = term_tests["plain", "day_of_year"]["band"]
    assert (
        mean(
            point["lower_mw"]
            < TRUE_EFFECTS["day_of_year"](point["x"])
            < point["upper_mw"]
            for point in band
        )
        > 0.85
    )
    assert 20 < term_tests["plain", "day_of_year"]["mean_band_width_mw"] < 200
    assert term_tests["flat", "hour"]["p_value"] is None


def test_degenerate_training_data_yields_finite_models(spark, models):
    summary = {
        row["respondent"]: row for row in collect_dicts(additive.summarize_fit(models))
    }
    assert "too short" not in summary
    assert collect_tuples(
        [summary["flat"]], "total_ss", "residual_ss", "deviance_explained", "adj_r2"
    ) == [(0, 0, None, None)]

    weekdays_df = additive.compute_partial_effects(models).filter(
        "respondent = 'no Monday' AND term = 'weekday' AND x IN (1, 3)"
    )
    assert collect_tuples(weekdays_df, "effect_mw") == [(0,), (0,)]
    extremes = [
        make_hourly_row(name, datetime(2024, 12, 30), temp_composite_c=t)
        for name in summary
        for t in (-40.0, 50.0)
    ]
    predicted = collect_dicts(
        additive.predict(make_df(spark, HOURLY_SCHEMA, extremes), models)
    )
    assert len(predicted) == len(extremes) and all(
        30_000 < hour["pred_gam"] < 200_000 for hour in predicted
    )


@pytest.mark.parametrize("df", [1, 24, 8759])
@pytest.mark.parametrize("t", [0, 1e-4, 0.5, 1.74, 9.36])
def test_p_values_match_integrated_t_density(t, df):
    assert f_survival(t * t, 1, df) == pytest.approx(
        plain.student_t_p_value(t, df), abs=1e-9
    )


def test_f_survival_matches_closed_form_at_two_degrees_of_freedom():
    assert f_survival(80, 2, 400.5) == pytest.approx(
        (1 + 2 * 80 / 400.5) ** (-400.5 / 2), rel=1e-10, abs=0
    )


def expected_diebold_mariano(hours, challenger):
    groups = group_by_key(hours, "respondent")
    return [
        (name, *result)
        for name, rows in groups.items()
        for result in plain.diebold_mariano(rows, challenger)
    ]


def test_sample_naive_dm_test_matches_reference(query, sql):
    expected = [
        row
        | {
            "p_value": row["dm_stat"]
            and float(plain.student_t_p_value(row["dm_stat"], row["n_hours"] - 1))
        }
        for row in sql("naive_dm_statistics")
    ]
    assert_same_rows(query("naive_dm_test"), expected)


@pytest.fixture(scope="module")
def sample_hours(sql):
    """Return sample hours with non-null demand and temperature, joined to the seasonal naive forecast.

    Rows are grouped by respondent. Respondents with too few training hours are excluded.
    """
    naive_preds = {
        (hour["respondent"], hour["ts_utc"]): hour["pred_naive"]
        for hour in sql("seasonal_naive")
    }
    valid_hours = (
        hour
        | {
            "pred_naive": naive_preds[hour["respondent"], hour["ts_utc"]],
            "year": hour["date_local"].year,
        }
        for hour in sql("hourly_mart")
        if hour["demand_mw"] is not None and hour["temp_composite_c"] is not None
    )
    groups = group_by_key(valid_hours, "respondent")
    return {
        name: hours
        for name, hours in groups.items()
        if sum(hour["year"] <= 2022 for hour in hours) >= 400
    }


def test_sample_model_outperforms_seasonal_naive(query, sample_hours):
    predicted = {
        (row["respondent"], row["ts_utc"]): row["pred_gam"]
        for row in query("additive_forecast")
    }
    all_test_hours, comparable = [], []
    for name, hours in sample_hours.items():
        trained_months = {hour["month_local"] for hour in hours if hour["year"] <= 2022}
        test_hours = [
            hour | {"pred_gam": predicted[name, hour["ts_utc"]]}
            for hour in hours
            if hour["year"] == 2023
        ]
        all_test_hours += test_hours
        comparable += [
            hour
            for hour in test_hours
            if hour["pred_naive"] and hour["month_local"] in trained_months
        ]
    assert collect_tuples(query("additive_forecast")) == collect_tuples(
        all_test_hours, *query("additive_forecast")[0]
    )
    assert mean_forecast_error(comparable, "pred_gam") < mean_forecast_error(
        comparable, "pred_naive"
    )


def test_sample_comparisons_are_consistent_with_published_predictions(query):
    hours = [
        hour | {"month": hour["ts_local"].month} for hour in query("additive_forecast")
    ]
    assert_close(
        collect_tuples(query("additive_dm_test")),
        expected_diebold_mariano(hours, "pred_gam"),
        1e-8,
    )
    expected = []
    for key, rows in group_by_key(hours, "respondent", "month").items():
        operator_mape = mean_forecast_error(rows, "forecast_mw")
        model_mape = mean_forecast_error(rows, "pred_gam")
        expected.append(
            (
                *key,
                len(rows),
                operator_mape,
                model_mape,
                None if operator_mape is None else model_mape - operator_mape,
            )
        )
    assert_close(collect_tuples(query("head_to_head")), expected, 1e-8)


def test_sample_fits_are_at_least_as_good_as_linear_model(query, sample_hours):
    assert {row["respondent"] for row in query("additive_fit_summary")} == set(
        sample_hours
    )
    for row in query("additive_fit_summary"):
        hours = [
            hour for hour in sample_hours[row["respondent"]] if hour["year"] <= 2022
        ]
        y = np.array([hour["demand_mw"] for hour in hours])
        x = np.array(
            [
                [
                    hour["temp_composite_c"],
                    *(hour["dow_local"] == day for day in range(1, 8)),
                ]
                for hour in hours
            ]
        )
        assert (row["n_train"], row["total_ss"]) == (
            len(y),
            pytest.approx(len(y) * y.var(), rel=1e-9),
        )
        assert row["residual_ss"] <= ((y - x @ np.linalg.lstsq(x, y)[0]) ** 2).sum()
        assert 1 <= row["edf"] <= 200 and row["adj_r2"] < row["deviance_explained"] < 1


def test_sample_partial_effects_are_centred_cyclic_and_within_confidence_bands(
    query, sample_hours
):
    curves = {
        key: dict(collect_tuples(rows, "x", "effect_mw"))
        for key, rows in group_by_key(
            query("additive_partial_effects"), "respondent", "term"
        ).items()
    }
    for name, hours in sample_hours.items():
        training = [get_covariates(hour) for hour in hours if hour["year"] <= 2022]
        temperatures = [round(point["temperature"], 9) for point in training]
        degrees = range(math.ceil(min(temperatures)), math.floor(max(temperatures)) + 1)
        assert list(curves[name, "temperature"]) == list(degrees)
        assert curves[name, "weekday"][1] == 0
        for term, first, last in [("hour", 0, 24), ("day_of_year", 1, 366)]:
            assert curves[name, term][first] == pytest.approx(
                curves[name, term][last], abs=1e-6
            )
            assert mean(
                curves[name, term][point[term]] for point in training
            ) == pytest.approx(0, abs=1e-6)
    assert len(query("additive_term_tests")) == 4 * len(sample_hours)
    for row in query("additive_term_tests"):
        if curve := curves.get((row["respondent"], row["term"])):
            assert all(
                point["lower_mw"] <= curve[point["x"]] <= point["upper_mw"]
                for point in row["band"]
            )


def test_sample_holdout_is_scored_with_persisted_models(
    spark, sample_dir, sample_hours, query, tmp_path
):
    options = Options(output_dir=str(tmp_path))
    actual = collect_tuples(
        forecasts.final_holdout_accuracy(spark, sample_dir, options)
    )
    dataset = Dataset(spark, sample_dir, options)
    scored_df = additive.predict(
        dataset.hourly(), dataset.warehouse.read(DEMAND_MODELS)
    )
    predicted = {
        (name, timestamp): mw
        for name, timestamp, mw in collect_tuples(
            scored_df, "respondent", "ts_utc", "pred_gam"
        )
    }
    hours = [
        hour | {"pred_gam": predicted[name, hour["ts_utc"]]}
        for name, rows in sample_hours.items()
        for hour in rows
    ]

    holdout = [
        hour
        for hour in hours
        if hour["year"] >= 2024 and hour["forecast_mw"] and hour["pred_naive"]
    ]
    expected = [
        (
            *key,
            len(rows),
            *(
                mean_forecast_error(rows, column)
                for column in ("pred_naive", "forecast_mw", "pred_gam")
            ),
        )
        for key, rows in group_by_key(holdout, "respondent", "year").items()
    ]
    assert_close(actual, expected)
    assert mean_forecast_error(holdout, "pred_gam") < mean_forecast_error(
        holdout, "pred_naive"
    )

    training = group_by_key(
        (hour for hour in hours if hour["year"] <= 2022), "respondent"
    )
    expected_rss = [
        (name, sum((hour["demand_mw"] - hour["pred_gam"]) ** 2 for hour in rows))
        for name, rows in training.items()
    ]
    assert_close(
        collect_tuples(query("additive_fit_summary"), "respondent", "residual_ss"),
        expected_rss,
        1e-7,
    )


def test_iteration_limit_flags_non_convergence_or_raises(monkeypatch):
    rng = np.random.default_rng(1)
    level = rng.integers(8, size=500)
    design = np.column_stack(
        [np.ones(500), np.eye(8)[level], np.sin(level) + rng.normal(size=500)]
    )
    fit_args = design.T @ design, 1, [[Spline("x", "x", 8)]]
    assert smoothing.fit(*fit_args).converged
    monkeypatch.setattr(smoothing, "_MAX_UPDATES", 2)
    assert not smoothing.fit(*fit_args).converged
    monkeypatch.setattr(significance, "_MAX_TERMS", 3)
    with pytest.raises(ConvergenceError):
        f_survival(1.0, 31, 41)
