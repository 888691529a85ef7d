"""Unoptimized reference time series regressions, using one least-squares fit per model."""

import math

import numpy as np


def pacf(y: np.ndarray, max_lags: int) -> list[float]:
    coefficients = []
    for k in range(1, max_lags + 1):
        design = np.column_stack(
            [np.ones(len(y) - k), *(y[k - j : -j] for j in range(1, k + 1))]
        )
        coefficients.append(np.linalg.lstsq(design, y[k:], rcond=None)[0][-1])
    return coefficients


def dickey_fuller(y: np.ndarray) -> tuple[int, int, float]:
    """Return the augmented Dickey-Fuller lag order, observation count and test statistic."""
    y_diff = np.diff(y)
    max_lags = math.ceil(12 * (len(y) / 100) ** 0.25)

    def fit_ols(lags: int, start: int) -> tuple[float, float]:
        t = np.arange(start, len(y_diff))
        design = np.column_stack(
            [t**0, y[t], *(y_diff[t - j] for j in range(1, lags + 1))]
        )
        coefficients = np.linalg.lstsq(design, y_diff[t], rcond=None)[0]
        rss = np.sum((y_diff[t] - design @ coefficients) ** 2)
        variance = rss / (len(t) - lags - 2) * np.linalg.inv(design.T @ design)[1, 1]
        return len(t) * math.log(rss / len(t)) + 2 * lags, coefficients[1] / math.sqrt(
            variance
        )

    best_lag = min(range(max_lags + 1), key=lambda lags: fit_ols(lags, max_lags)[0])
    return best_lag, len(y_diff) - best_lag, fit_ols(best_lag, best_lag)[1]
