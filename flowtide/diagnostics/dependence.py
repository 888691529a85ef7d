"""Autocorrelation and stationarity diagnostics. Lags are row offsets, so time gaps are ignored."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, pandas_udf, size

from flowtide.models.autoregression import (
    dickey_fuller,
    compute_partial_autocorrelations,
)
from flowtide.operators.series import group_points_by_series, with_chart_columns
from flowtide.runtime import repartition_for_compute

MAX_LAGS = 40

# A series must exceed this length to support a regression on MAX_LAGS lags.
REGRESSION_LENGTH_THRESHOLD = 100

# Correlations inside this band are consistent with white noise at the 5% significance level.
_CONFIDENCE_BAND_SQL = "1.96 / sqrt(n_points) AS band"

# ADF critical values for n_obs observations, keyed by significance level (MacKinnon, 2010).
_ADF_CRITICAL_VALUES_SQL = {
    1: "-3.43035D - 6.5393D / n_obs - 16.786D / pow(n_obs, 2) - 79.433D / pow(n_obs, 3)",
    5: "-2.86154D - 2.8903D / n_obs - 4.234D / pow(n_obs, 2) - 40.04D / pow(n_obs, 3)",
    10: "-2.56677D - 1.5384D / n_obs - 2.809D / pow(n_obs, 2)",
}


def long_series(
    points: DataFrame,
    keys: Sequence[str],
    length_threshold: int = REGRESSION_LENGTH_THRESHOLD,
) -> DataFrame:
    """Return one row per series longer than ``length_threshold``, partitioned across all cores."""
    return group_points_by_series(repartition_for_compute(points, keys), keys).where(
        f"size(points) > {length_threshold}"
    )


def rolling_statistics(
    points: DataFrame, keys: Sequence[str], window_size: int = 12
) -> DataFrame:
    """Compute the rolling mean and sample standard deviation; null until the window is full."""
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY time_stamp"
    rolling_window = f"OVER ({window_spec} ROWS {window_size - 1} PRECEDING)"
    is_window_full = f"row_number() OVER ({window_spec}) >= {window_size}"
    return with_chart_columns(points).selectExpr(
        *keys,
        "ds",
        "y",
        f"if({is_window_full}, avg(y) {rolling_window}, NULL) AS rolling_mean",
        f"if({is_window_full}, stddev_samp(y) {rolling_window}, NULL) AS rolling_std",
    )


def autocorrelation(
    points: DataFrame, keys: Sequence[str], max_lag: int = MAX_LAGS
) -> DataFrame:
    """Compute the ACF at lags 0 to ``max_lag`` for non-constant series longer than ``max_lag``.

    All lags share one window, which avoids a self-join or exploding the input rows.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    lags = range(max_lag + 1)
    centred = points.selectExpr(
        "*", f"value - avg(value) OVER ({partition_clause}) AS centred"
    )
    products = centred.selectExpr(
        *keys,
        "value",
        *(
            f"centred * lag(centred, {k}) OVER ({partition_clause} ORDER BY time_stamp) AS product_{k}"
            for k in lags
        ),
    )
    sums = products.groupBy(*keys).agg(
        expr("count(*) AS n_points"),
        expr("min(value) < max(value) AS varies"),
        expr(f"array({', '.join(f'sum(product_{k})' for k in lags)}) AS sums"),
    )
    return (
        sums.where(f"n_points > {max_lag} AND varies")
        .selectExpr(
            *keys,
            "n_points",
            "sums[0] AS squares",
            "posexplode(sums) AS (lag, product)",
        )
        .selectExpr(
            *keys, "lag", "n_points", "product / squares AS acf", _CONFIDENCE_BAND_SQL
        )
    )


def partial_autocorrelation(
    points: DataFrame, keys: Sequence[str], max_lag: int = MAX_LAGS
) -> DataFrame:
    """Compute the least-squares PACF at lags 1 to ``max_lag`` for each sufficiently long series."""

    @pandas_udf("array<double>")
    def compute_pacf(series: pd.Series) -> pd.Series:
        return series.map(lambda y: compute_partial_autocorrelations(y, max_lag))

    return (
        long_series(points, keys)
        .withColumns(
            {
                "n_points": size("points").cast("long"),
                "by_lag": compute_pacf("points.value"),
            }
        )
        # A non-outer explode would make Spark re-evaluate the UDF to filter out empty arrays.
        .selectExpr(*keys, "n_points", "posexplode_outer(by_lag) AS (position, pacf)")
        .selectExpr(
            *keys, "position + 1 AS lag", "n_points", "pacf", _CONFIDENCE_BAND_SQL
        )
    )


def run_adf_test(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each sufficiently long series where it is defined."""

    @pandas_udf(
        "array<struct<lags_used int, n_obs bigint, statistic double, p_value double>>"
    )
    def compute_adf(series: pd.Series) -> pd.Series:
        results = map(dickey_fuller, series)
        return pd.Series([[result._asdict()] if result else [] for result in results])

    return (
        long_series(points, keys)
        .select(*keys, inline(compute_adf("points.value")))
        .selectExpr(
            *keys,
            "lags_used",
            "n_obs",
            "statistic",
            f"{_ADF_CRITICAL_VALUES_SQL[5]} AS critical_5",
            f"statistic < {_ADF_CRITICAL_VALUES_SQL[5]} AS stationary",
            "p_value",
        )
    )


def stationarity_by_level(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Evaluate each `run_adf_test` statistic at the 1%, 5% and 10% significance levels."""
    map_entries = ", ".join(
        f"{level}, {critical_value}"
        for level, critical_value in _ADF_CRITICAL_VALUES_SQL.items()
    )
    return (
        run_adf_test(points, keys)
        .selectExpr(
            "*", f"explode(map({map_entries})) AS (level_percent, critical_value)"
        )
        .select(*keys, "level_percent", "n_obs", "statistic", "critical_value")
        .withColumn("stationary", expr("statistic < critical_value"))
    )
