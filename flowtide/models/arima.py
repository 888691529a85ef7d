"""ARIMA models estimated with the two-stage regression of Hannan and Rissanen (1982).

The residuals of a long autoregression approximate the unobserved innovations. The series is then
regressed on its own lags and the lagged innovations. This is non-iterative, so a grid search over
orders is cheap.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from flowtide.models.autoregression import build_lag_matrix

_LONG_AR_ORDER = 24

# Moving-average roots are clipped to this modulus to keep the model invertible, so errors decay.
_MAX_ROOT_MODULUS = 0.99


class ArimaOrder(NamedTuple):
    """The autoregressive, differencing and moving-average orders of a model."""

    p: int
    d: int
    q: int


def compute_one_step_errors(
    y: np.ndarray, n_train: int, orders: Sequence[ArimaOrder]
) -> np.ndarray:
    """Fit each order on the first ``n_train`` points and return one-step errors for all of ``y``.

    Entry [t, i] is y[t] minus the forecast of order i from the points before t. It is NaN where
    there is no forecast yet, and for every t if the order could not be estimated.
    """
    max_q = max(order.q for order in orders)
    errors = np.zeros((max_q + len(y), len(orders)))
    ma_coefs = np.zeros((max_q, len(orders)))
    for d in {order.d for order in orders}:
        z = np.diff(y, d)
        z = z - z[: n_train - d].mean()
        train = z[: n_train - d]
        innovations = _estimate_innovations(train)
        for index, order in enumerate(orders):
            if order.d == d:
                phi, theta = _estimate_coefficients(train, innovations, order)
                errors[max_q + d :, index] = z - build_lag_matrix(z, order.p) @ phi
                ma_coefs[max_q - order.q :, index] = theta[::-1]

    for t in range(len(y)):
        errors[max_q + t] -= (ma_coefs * errors[t : max_q + t]).sum(axis=0)
    has_history = np.arange(len(y))[:, None] >= [max(order.d, 1) for order in orders]
    return np.where(has_history, errors[max_q:], np.nan)


def _estimate_innovations(train: np.ndarray) -> np.ndarray:
    lag_matrix = build_lag_matrix(train, min(_LONG_AR_ORDER, len(train) // 6))
    return train - lag_matrix @ np.linalg.lstsq(lag_matrix, train, rcond=None)[0]


def _estimate_coefficients(
    train: np.ndarray, innovations: np.ndarray, order: ArimaOrder
) -> tuple[np.ndarray, np.ndarray]:
    """Return the autoregressive and moving-average coefficients, all NaN if the solver fails."""
    start = max(order.p, order.q)
    design = np.hstack(
        [build_lag_matrix(train, order.p), build_lag_matrix(innovations, order.q)]
    )[start:]
    try:
        phi, theta = np.split(
            np.linalg.lstsq(design, train[start:], rcond=1e-10)[0], [order.p]
        )
        roots = np.roots([1.0, *theta])
    except np.linalg.LinAlgError:
        return np.full(order.p, np.nan), np.full(order.q, np.nan)
    roots = roots / np.maximum(np.abs(roots) / _MAX_ROOT_MODULUS, 1)
    return phi, np.atleast_1d(np.poly(roots)).real[1:]
