"""Tests for the numerical models against textbook formulas and series with known ground truth."""

import math

import numpy as np
import pytest

from flowtide.models import additive
from flowtide.models.additive import AdditiveModel, solve_lasso
from flowtide.models.arima import ArimaOrder, compute_one_step_errors
from flowtide.models.autoregression import (
    dickey_fuller,
    compute_partial_autocorrelations,
)
from flowtide.plans.catalog import REPORTS
from tests import textbook
from tests.brute_force import HOUR, ReferenceDataset


@pytest.fixture
def noise():
    return np.random.default_rng(0).normal(size=2000)


def simulate_arma(
    innovations: np.ndarray, phi: float, theta: float = 0.0
) -> np.ndarray:
    y = np.zeros(len(innovations))
    for t in range(1, len(y)):
        y[t] = phi * y[t - 1] + innovations[t] + theta * innovations[t - 1]
    return y


def test_additive_model_recovers_changepoint_and_both_seasonalities(noise):
    hours = np.arange(2024)
    expected = {
        "trend": 100 + 0.02 * hours - 0.05 * np.maximum(hours - 900, 0),
        "daily": 8 * np.sin(2 * np.pi * hours / 24),
        "weekly": 5 * np.cos(2 * np.pi * hours / 168),
    }
    components = AdditiveModel(0.2).components(
        hours[:2000], sum(expected.values())[:2000] + noise, hours
    )
    for name, values in expected.items():
        assert np.abs(components[name] - values).max() < 0.5


def test_smaller_changepoint_scale_reduces_trend_flexibility(noise):
    hours = np.arange(300)
    y = 50 + np.cumsum(noise[:300])
    trends = [
        AdditiveModel(s).components(hours, y, hours)["trend"]
        for s in (0.0001, 0.03, 0.5)
    ]
    slope_changes = [np.abs(np.diff(trend, 2)).sum() for trend in trends]
    assert (
        slope_changes == sorted(slope_changes)
        and slope_changes[0] < 0.01 * slope_changes[-1]
    )


@pytest.mark.parametrize(
    "hours", [[0, 1], [0, 500], [0, 24, 48, 72], range(0, 5000, 168)]
)
def test_extrapolates_linear_trend_from_sparse_history(hours):
    hours = np.array(hours)
    future = np.arange(6000, 6030)
    components = AdditiveModel(0.2).components(hours, 7.0 + 3 * hours, future)
    assert sum(components.values()) == pytest.approx(7.0 + 3 * future, rel=1e-6)


@pytest.mark.parametrize(
    ("hours", "y"), [([5, 5, 5], [1.0, 2.0, 6.0]), ([1, 2, 3], [0.0] * 3)]
)
def test_single_hour_or_all_zero_history_gives_constant_forecast(hours, y):
    components = AdditiveModel(0.2).components(
        np.array(hours), np.array(y), np.arange(6, 9)
    )
    assert sum(components.values()) == pytest.approx([np.mean(y)] * 3)


def test_duplicate_points_are_equivalent_to_frequency_weights():
    hours = np.arange(200)
    y = np.tile([100.0, 200.0], 100)
    repeats = np.tile([1, 9], 100)
    future = np.arange(200, 224)
    duplicated = AdditiveModel(0.2).components(
        hours.repeat(repeats), y.repeat(repeats), future
    )
    weighted = AdditiveModel(0.2).components(hours, y, future, repeats)
    assert sum(duplicated.values()) == pytest.approx(sum(weighted.values()))
    assert sum(duplicated.values()).mean() == pytest.approx(190, abs=2)


@pytest.mark.parametrize("toll", [0.1, 3, 30, 1000])
def test_lasso_solution_satisfies_kkt_conditions(noise, toll):
    design = np.cumsum(noise[:1200].reshape(60, 20), axis=1)
    gram = design.T @ design
    target = design.T @ noise[-60:]
    penalties = toll * (np.arange(20) > 2)
    weights = solve_lasso(gram, target, penalties, noise[:20])
    neg_gradient = target - gram @ weights
    assert neg_gradient[weights != 0] == pytest.approx(
        (penalties * np.sign(weights))[weights != 0], abs=1e-8
    )
    assert (np.abs(neg_gradient) <= penalties + 1e-8).all()


def test_all_report_fits_converge(data_dir, monkeypatch):
    def predict(name, fit):
        hours = np.array([t // HOUR for t, _ in fit.history])
        y = [float(y) for _, y in fit.history]
        components = REPORTS[name].model.components(
            hours, np.array(y), hours[-1] + np.arange(48)
        )
        return sum(components.values()) / np.abs(y).max()

    dataset = ReferenceDataset(data_dir)
    fits = [(name, fit) for name in REPORTS for fit in dataset.fits(name)]
    baseline = np.array([predict(*fit) for fit in fits])
    monkeypatch.setattr(additive, "_VARIANCE_TOLERANCE", 1e-14)
    assert np.abs(baseline - [predict(*fit) for fit in fits]).max() < 1e-6


def test_partial_autocorrelation_matches_per_lag_regression(noise):
    y = 1000 + simulate_arma(noise[:101], 0.6)
    assert compute_partial_autocorrelations(y, 40) == pytest.approx(
        textbook.pacf(y, 40), abs=1e-8
    )


@pytest.mark.parametrize(
    ("y", "solvable"),
    [(np.full(120, 1 / 3), 0), (np.arange(120) / 7, 1), (np.arange(120.0) % 3, 2)],
)
def test_pacf_and_dickey_fuller_are_undefined_for_collinear_regressors(y, solvable):
    coefficients = compute_partial_autocorrelations(y, 5)
    assert [c is not None for c in coefficients] == [k < solvable for k in range(5)]
    assert dickey_fuller(y) is None


@pytest.mark.parametrize(("phi", "stationary"), [(0.3, True), (1.0, False)])
def test_dickey_fuller_matches_textbook_implementation(noise, phi, stationary):
    y = simulate_arma(noise[:400], phi, theta=0.7)
    result = dickey_fuller(y)
    assert result[:3] == pytest.approx(textbook.dickey_fuller(y))
    assert result.lags_used > 0 and (result.p_value < 0.05) == stationary


def test_arima_errors_approximate_true_innovations(noise):
    y = 20 + simulate_arma(noise, 0.7, 0.4)
    stationary_errors = compute_one_step_errors(y, 1500, [ArimaOrder(1, 0, 1)])[
        1500:, 0
    ]
    integrated_errors = compute_one_step_errors(
        np.cumsum(y), 1500, [ArimaOrder(1, 1, 1)]
    )[1500:, 0]
    assert np.std(stationary_errors - noise[1500:]) < 0.1
    assert np.std(integrated_errors - noise[1500:]) < 0.1


def test_arima_forecasts_have_no_lookahead_bias(noise):
    orders = [ArimaOrder(2, 0, 3), ArimaOrder(4, 1, 1)]
    y = simulate_arma(noise[:200], 0.5)
    perturbed = np.concatenate([y[:180], y[180:] + 100])
    before, after = (
        s[:, None] - compute_one_step_errors(s, 154, orders) for s in (y, perturbed)
    )
    assert np.isnan(before[0]).all()
    assert after[1:181] == pytest.approx(before[1:181])


@pytest.mark.parametrize(
    "y", [np.full(150, 4.0), np.arange(150.0), np.arange(150.0) % 2]
)
def test_arima_stays_finite_on_degenerate_series(y):
    errors = compute_one_step_errors(
        y, 115, [ArimaOrder(p, d, 4) for p in (1, 4) for d in (0, 1)]
    )
    assert np.isfinite(errors[1:]).all()
    assert math.isclose(np.mean(errors[115:] ** 2, axis=0).min(), 0, abs_tol=1e-3)
