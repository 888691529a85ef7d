"""Forecasting operators. Neither model needs a shuffle, because each fit is already a single row."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf

from flowtide.functions.epoch import HOUR_MS, calendar_columns
from flowtide.models.additive import COMPONENTS, AdditiveModel


def predict_additive(
    fits: DataFrame, keys: Sequence[str], model: AdditiveModel
) -> DataFrame:
    """Predict with a piecewise-linear trend and Fourier seasonality.

    Returns one row per target: the keys, ``kind``, ``n_points``, ``n_fit``, ``ds``, the actual
    ``y`` if available, ``trend``, ``daily``, ``weekly`` and their sum ``yhat``.
    """

    @pandas_udf(", ".join(f"{name} array<double>" for name in COMPONENTS))
    def predict_components(
        times: pd.Series,
        values: pd.Series,
        sample_counts: pd.Series,
        target_times: pd.Series,
    ) -> pd.DataFrame:
        predictions = [
            model.components(history_ms // HOUR_MS, y, target_ms // HOUR_MS, counts)
            for history_ms, y, counts, target_ms in zip(
                times, values, sample_counts, target_times, strict=True
            )
        ]
        return pd.DataFrame(predictions, columns=COMPONENTS)

    fit_columns = [*keys, "kind", "n_points", "n_fit"]
    component_fields = ", ".join(f"parts.{name}" for name in COMPONENTS)
    components = predict_components(
        "history.time_stamp", "history.y", "repeats", "targets.time_stamp"
    )
    return (
        fits.withColumn("parts", components)
        .selectExpr(*fit_columns, f"inline(arrays_zip(targets, {component_fields}))")
        .selectExpr(
            *fit_columns,
            "timestamp_millis(targets.time_stamp) AS ds",
            "targets.y",
            *COMPONENTS,
            f"{' + '.join(COMPONENTS)} AS yhat",
        )
    )


def predict_linear_baseline(
    fits: DataFrame, keys: Sequence[str], effects: Sequence[str]
) -> DataFrame:
    """Predict with a least-squares linear trend plus calendar effects, using only window functions.

    ``effects`` may include ``"hour"`` and ``"weekday"``, fitted in the given order. Each is the mean
    remaining residual for that hour or weekday, or 0 if it has no training points. Returns the
    same rows as `predict_additive`, with ``trend`` and ``yhat``.
    """
    fit_columns = [*keys, "kind", "n_points", "n_fit"]
    partition_keys = ", ".join([*keys, "kind"])
    predictions = (
        fits.selectExpr(
            "*", "size(history) AS n_history", "get(history, 0).time_stamp AS origin"
        )
        .selectExpr("*", "posexplode(concat(history, targets)) AS (position, point)")
        .selectExpr(
            *fit_columns,
            "point.*",
            "position >= n_history AS is_target",
            "if(position < n_history, point.y, NULL) AS known",
            f"(point.time_stamp - origin) / {HOUR_MS} AS elapsed",
        )
        .withColumns(calendar_columns())
        .selectExpr(
            "*",
            f"regr_intercept(known, elapsed) OVER (PARTITION BY {partition_keys})"
            f" + elapsed * regr_slope(known, elapsed) OVER (PARTITION BY {partition_keys}) AS trend",
        )
        .selectExpr("*", "trend AS yhat")
    )
    for effect in effects:
        mean_residual = (
            f"avg(known - yhat) OVER (PARTITION BY {partition_keys}, {effect})"
        )
        predictions = predictions.withColumn(
            "yhat", expr(f"yhat + coalesce({mean_residual}, 0)")
        )
    return predictions.where("is_target").selectExpr(
        *fit_columns, "timestamp_millis(time_stamp) AS ds", "y", "trend", "yhat"
    )
