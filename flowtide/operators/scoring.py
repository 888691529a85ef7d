"""Forecast error metrics comparing predictions ``yhat`` with actual values ``y``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, percentile


def with_errors(predictions_df: DataFrame) -> DataFrame:
    """Add ``error`` and ``ape``, the absolute percentage error, which is null where y is 0."""
    return predictions_df.selectExpr(
        "*", "y - yhat AS error", "try_divide(100 * abs(y - yhat), abs(y)) AS ape"
    )


def score(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute error metrics per forecast. Each group has at most one horizon of predictions.

    Returns ``n_scored``, ``test_rmse``, ``test_mape``, ``std_mape`` (population standard deviation
    of APE), the minimum, median and maximum APE as fractions, and ``test_mape_98`` (mean of the
    APE values strictly below their 98th percentile).
    """
    ape_cutoff = percentile("ape", 0.98).over(Window.partitionBy(*keys))
    return (
        with_errors(predictions_df)
        .withColumn("ape_98", ape_cutoff)
        .groupBy(*keys)
        .agg(
            expr("count(*) AS n_scored"),
            expr("sqrt(avg(error * error)) AS test_rmse"),
            expr("avg(ape) AS test_mape"),
            expr("stddev_pop(ape) AS std_mape"),
            expr("min(ape) / 100 AS min_error_rate"),
            expr("median(ape) / 100 AS median_error_rate"),
            expr("max(ape) / 100 AS max_error_rate"),
            expr("avg(if(ape < ape_98, ape, NULL)) AS test_mape_98"),
        )
    )
