"""Least-squares autoregression for partial autocorrelations and unit-root testing."""

from math import ceil, erfc, sqrt
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A column is linearly dependent if its QR diagonal entry is this small relative to the series' norm.
_RANK_TOLERANCE = 1e-11

# MacKinnon (1994) approximation to the distribution of the unit-root statistic in a model with a
# constant: polynomial coefficients (lowest power first) on either side of the cutoff, and the
# range in which they are valid.
_SMALL_P_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
_LARGE_P_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)
_TAU_CUTOFF = -1.61
_TAU_RANGE = (-18.83, 2.74)


class AdfResult(NamedTuple):
    """The result of an augmented Dickey-Fuller test."""

    lags_used: int
    n_obs: int
    statistic: float
    p_value: float


def build_lag_matrix(values: np.ndarray, lags: int) -> np.ndarray:
    """Return a matrix whose row t is values[t-1] to values[t-lags], zero-padded at the start."""
    padded = np.concatenate([np.zeros(lags), values])
    return sliding_window_view(padded, lags)[:-1, ::-1]


def compute_partial_autocorrelations(
    y: np.ndarray, max_lags: int
) -> list[float | None]:
    """Return the last coefficient of y regressed on a constant and k lags, for k = 1..max_lags.

    Rows shared by all lag orders are QR-factorised once, and each k appends its few extra rows.
    The coefficient is ``None`` where the regressors are linearly dependent.
    """
    design = np.column_stack([np.ones(len(y)), build_lag_matrix(y, max_lags), y])
    shared_r_factor = np.linalg.qr(design[max_lags:], mode="r")
    coefficients = []
    for k in range(1, max_lags + 1):
        rows = np.vstack([shared_r_factor, design[k:max_lags]])
        r_factor = np.linalg.qr(rows[:, [*range(k + 1), -1]], mode="r")
        is_full_rank = _has_full_rank(r_factor, k + 1, y)
        coefficients.append(
            float(r_factor[k, -1] / r_factor[k, k]) if is_full_rank else None
        )
    return coefficients


def dickey_fuller(y: np.ndarray) -> AdfResult | None:
    """Test for a unit root, with the number of lagged differences chosen by AIC.

    Returns ``None`` if the largest model is rank-deficient or fits the data exactly.
    """
    max_lags = ceil(12 * (len(y) / 100) ** 0.25)
    diffs = np.diff(y)
    constant = np.ones(len(diffs))
    level = y[:-1]
    lagged_diffs = build_lag_matrix(diffs, max_lags)

    full_design = np.column_stack([constant, level, lagged_diffs, diffs])[max_lags:]
    r_factor = np.linalg.qr(full_design, mode="r")
    if not _has_full_rank(r_factor, full_design.shape[1], y):
        return None
    # The models are nested, so each one's RSS is a suffix sum of squares of R's last column.
    rss = np.cumsum(r_factor[::-1, -1] ** 2)[::-1][2:]
    lags = int(np.argmin(len(full_design) * np.log(rss) + 2 * np.arange(max_lags + 1)))

    best_design = np.column_stack([constant, lagged_diffs[:, :lags], level, diffs])[
        lags:
    ]
    r_factor = np.linalg.qr(best_design, mode="r")
    residual_std = abs(r_factor[-1, -1]) / sqrt(len(best_design) - lags - 2)
    statistic = float(np.sign(r_factor[-2, -2]) * r_factor[-2, -1] / residual_std)
    return AdfResult(lags, len(best_design), statistic, _compute_p_value(statistic))


def _has_full_rank(r_factor: np.ndarray, n_columns: int, y: np.ndarray) -> bool:
    """Check whether the first ``n_columns`` of a design matrix (constant first) have full rank."""
    abs_diagonal = np.abs(np.diag(r_factor))[1:n_columns]
    return len(r_factor) >= n_columns and bool(
        (abs_diagonal > _RANK_TOLERANCE * np.linalg.norm(y)).all()
    )


def _compute_p_value(statistic: float) -> float:
    coefficients = (
        _SMALL_P_COEFFICIENTS if statistic <= _TAU_CUTOFF else _LARGE_P_COEFFICIENTS
    )
    z = np.polyval(coefficients[::-1], np.clip(statistic, *_TAU_RANGE))
    return 0.5 * erfc(-z / sqrt(2))
