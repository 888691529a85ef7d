"""Per-series ARIMA order selection using walk-forward validation of one-step-ahead forecasts."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, expr, pandas_udf

from flowtide.diagnostics.dependence import long_series
from flowtide.models.arima import ArimaOrder, compute_one_step_errors

ORDERS = tuple(
    ArimaOrder(*order) for order in product(range(1, 5), range(2), range(1, 5))
)
TRAIN_PERCENT = 77


def search_orders(
    points: DataFrame, keys: Sequence[str], orders: Sequence[ArimaOrder] = ORDERS
) -> DataFrame:
    """Return each order's mean squared error on the test split of each series.

    ``mse`` is null for an order that fails to fit, ``best`` flags the lowest MSE, and ``naive_mse``
    is the MSE of a naive forecast that predicts the previous value.
    """
    naive_squared_error = "pow(points[t].value - points[t - 1].value, 2)"
    naive_sse = f"aggregate(sequence(n_train, size(points) - 1), 0D, (s, t) -> s + {naive_squared_error})"
    return (
        _with_order_trials(points, keys, orders)
        .withColumn("n_test", expr("size(points) - n_train"))
        .withColumn("naive_mse", expr(f"{naive_sse} / n_test"))
        # A non-outer explode would make Spark re-evaluate the UDF to filter out empty arrays.
        .withColumn("trial", explode_outer("trials"))
        .selectExpr(
            *keys,
            *(f"trial.{field}" for field in ArimaOrder._fields),
            "n_train",
            "n_test",
            "naive_mse",
            "trial.mse",
            "trial <=> winner AS best",
        )
    )


def fitted_values(
    points: DataFrame, keys: Sequence[str], orders: Sequence[ArimaOrder] = ORDERS
) -> DataFrame:
    """Refit each series' best order on all its points and return the one-step-ahead predictions."""

    @pandas_udf("array<double>")
    def predict(series: pd.Series, best_trials: pd.DataFrame) -> pd.Series:
        fitted = []
        for y, (mse, *order) in zip(
            series, best_trials.itertuples(index=False), strict=True
        ):
            if pd.isna(mse):
                fitted.append(np.full(len(y), np.nan))
            else:
                fitted.append(
                    y
                    - compute_one_step_errors(
                        y, len(y), [ArimaOrder(*map(int, order))]
                    )[:, 0]
                )
        return pd.Series(fitted)

    return (
        _with_order_trials(points, keys, orders)
        .withColumn("fitted", predict("points.value", "winner"))
        .selectExpr(*keys, "winner", "inline(arrays_zip(points, fitted))")
        .selectExpr(
            *keys,
            "timestamp_millis(points.time_stamp) AS ds",
            "double(points.value) AS y",
            *(f"winner.{field}" for field in ArimaOrder._fields),
            "nanvl(fitted, NULL) AS fitted",
        )
    )


def _with_order_trials(
    points: DataFrame, keys: Sequence[str], orders: Sequence[ArimaOrder]
) -> DataFrame:
    """Return each long series with its (mse, p, d, q) ``trials`` and the lowest-MSE ``winner``."""

    @pandas_udf("array<struct<mse double, p int, d int, q int>>")
    def evaluate_orders(series: pd.Series, train_sizes: pd.Series) -> pd.Series:
        def evaluate_series(y: np.ndarray, n_train: int) -> list[dict]:
            mse_values = np.mean(
                compute_one_step_errors(y, n_train, orders)[n_train:] ** 2, axis=0
            )
            return [
                {"mse": mse if np.isfinite(mse) else None, **order._asdict()}
                for mse, order in zip(mse_values, orders, strict=True)
            ]

        return pd.Series(list(map(evaluate_series, series, train_sizes)))

    return (
        long_series(points, keys)
        .withColumn("n_train", expr(f"{TRAIN_PERCENT} * size(points) div 100"))
        .withColumn("trials", evaluate_orders("points.value", "n_train"))
        .withColumn(
            "winner", expr("array_min(filter(trials, trial -> trial.mse IS NOT NULL))")
        )
    )
