"""An additive model with a piecewise-linear trend and Fourier seasonality.

This is the decomposable model of Taylor and Letham, "Forecasting at Scale" (2018). Slope changes
have a Laplace prior and seasonal terms a normal one. The maximum a posteriori (MAP) estimate is
found by alternately solving for the exact weights and the noise variance until the latter converges.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8

_VARIANCE_TOLERANCE = 1e-7
_MIN_VARIANCE = 1e-10


class Seasonality(NamedTuple):
    """A seasonal component with a period of ``period`` hours and Fourier order ``harmonics``."""

    name: str
    period: int
    harmonics: int


DAILY_SEASONALITY = Seasonality("daily", 24, 4)
WEEKLY_SEASONALITY = Seasonality("weekly", 168, 3)
COMPONENTS = ("trend", DAILY_SEASONALITY.name, WEEKLY_SEASONALITY.name)


@dataclass(frozen=True)
class AdditiveModel:
    """Model hyperparameters; both prior scales are relative to the series' maximum absolute value.

    Attributes:
        changepoint_scale: Prior scale controlling trend flexibility.
        season_scale: Prior scale controlling seasonal amplitude.
        seasons: Seasonalities to fit; each is skipped if the history is shorter than its period.
    """

    changepoint_scale: float
    season_scale: float = 10.0
    seasons: tuple[Seasonality, ...] = (DAILY_SEASONALITY, WEEKLY_SEASONALITY)

    def components(
        self,
        hours: np.ndarray,
        y: np.ndarray,
        target_hours: np.ndarray,
        sample_counts: np.ndarray | None = None,
    ) -> dict[str, np.ndarray]:
        """Fit ``y`` at integer epoch ``hours`` and predict each component at ``target_hours``.

        All observations contribute, including those in the same hour. If ``y`` holds pre-aggregated
        means, ``sample_counts`` gives the number of observations in each.
        """
        components = {name: np.zeros(len(target_hours)) for name in COMPONENTS}
        if len(target_hours) == 0:
            return components
        hours, hour_idx = np.unique(hours, return_inverse=True)
        counts = np.bincount(hour_idx, sample_counts)
        y = (
            np.bincount(hour_idx, y if sample_counts is None else y * sample_counts)
            / counts
        )
        n = len(y)
        span = hours[-1] - hours[0]
        y_scale = np.abs(y).max() or 1.0

        all_hours = np.concatenate([hours, target_hours])
        time = (all_hours - hours[0]) / max(span, 1)
        linear_basis = np.column_stack([np.ones_like(time), time])
        blocks = {
            "trend": np.maximum(time[:, None] - time[_get_changepoint_positions(n)], 0)
        }
        blocks.update(
            {
                s.name: _build_fourier_features(all_hours, s)
                for s in self.seasons
                if span >= s.period
            }
        )

        # The intercept and slope are unpenalised, so project them out of the other columns.
        sqrt_weights = np.sqrt(counts / counts.mean())[:, None]
        columns = sqrt_weights * np.column_stack(
            [*(block[:n] for block in blocks.values()), y / y_scale]
        )
        train_basis = sqrt_weights * linear_basis[:n]
        linear_coefs = np.linalg.pinv(train_basis.T @ train_basis) @ (
            train_basis.T @ columns
        )
        detrended = columns - train_basis @ linear_coefs
        weights = self._most_probable(
            detrended.T @ detrended, n, blocks["trend"].shape[1]
        )

        block_ends = np.cumsum([block.shape[1] for block in blocks.values()])
        for (name, block), block_weights in zip(
            blocks.items(), np.split(weights, block_ends[:-1]), strict=True
        ):
            components[name] = y_scale * (block[n:] @ block_weights)
        components["trend"] += y_scale * (
            linear_basis[n:] @ (linear_coefs[:, -1] - linear_coefs[:, :-1] @ weights)
        )
        return components

    def _most_probable(
        self, cross_products: np.ndarray, n: int, n_changepoints: int
    ) -> np.ndarray:
        """Compute the MAP estimate of the penalised weights from the cross products of features and y.

        A smaller variance weakens the priors, which lowers the variance again. The variance is
        therefore non-increasing and bounded below, so the loop terminates.
        """
        gram = cross_products[:-1, :-1]
        xty = cross_products[:-1, -1]
        yty = cross_products[-1, -1]
        is_changepoint = np.arange(len(gram)) < n_changepoints
        ridge = np.diag(~is_changepoint / self.season_scale**2)
        l1_penalties = is_changepoint / self.changepoint_scale
        weights = np.zeros(len(gram))
        previous_variance = np.inf
        while True:
            rss = yty - weights @ (2 * xty - gram @ weights)
            variance = max(rss / n, _MIN_VARIANCE)
            if not variance < previous_variance * (1 - _VARIANCE_TOLERANCE):
                return weights
            weights = solve_lasso(
                gram + variance * ridge, xty, variance * l1_penalties, weights
            )
            previous_variance = variance


def solve_lasso(
    gram: np.ndarray, target: np.ndarray, l1_penalties: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Minimise ``w @ gram @ w / 2 - target @ w + l1_penalties @ abs(w)`` with an exact active-set method.

    With the signs of the weights fixed, this is a linear system. A weight that would change sign is
    clamped to zero, and one whose absolute gradient exceeds its penalty enters the active set. The
    loss decreases at each step, so no sign pattern repeats (Osborne, Presnell and Turlach, 2000).
    """
    weights = start
    signs = np.sign(start * l1_penalties)
    best_loss = np.inf
    while True:
        active = (signs != 0) | (l1_penalties == 0)
        rhs = target - l1_penalties * signs
        candidate = np.zeros(len(target))
        candidate[active] = np.linalg.solve(gram[active][:, active], rhs[active])
        sign_changes = np.flatnonzero(candidate * signs < 0)
        if len(sign_changes):
            step_sizes = weights[sign_changes] / (
                weights[sign_changes] - candidate[sign_changes]
            )
            signs[sign_changes[step_sizes.argmin()]] = 0
            weights = weights + step_sizes.min() * (candidate - weights)
            continue
        weights = candidate
        neg_gradient = target - gram @ candidate
        loss = -candidate @ rhs / 2
        violations = np.where(active, 0, np.abs(neg_gradient) - l1_penalties)
        if violations.max(initial=0) <= 0 or not loss < best_loss:
            return weights
        signs[violations.argmax()], best_loss = (
            np.sign(neg_gradient[violations.argmax()]),
            loss,
        )


def _get_changepoint_positions(n: int) -> np.ndarray:
    """Return candidate changepoint indices, evenly spaced over the early part of the history."""
    last_idx = max(int(n * CHANGEPOINT_RANGE) - 1, 0)
    return np.rint(
        np.linspace(0, last_idx, min(MAX_CHANGEPOINTS, last_idx) + 1)
    ).astype(int)[1:]


def _build_fourier_features(hours: np.ndarray, seasonality: Seasonality) -> np.ndarray:
    cycles = (
        np.outer(np.arange(seasonality.period), np.arange(1, seasonality.harmonics + 1))
        / seasonality.period
    )
    period_features = np.hstack(
        [np.sin(2 * np.pi * cycles), np.cos(2 * np.pi * cycles)]
    )
    return period_features[hours % seasonality.period]
