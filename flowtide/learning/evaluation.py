"""Error metrics comparing predicted and ``actual`` response times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from flowtide.profiling.columns import compute_grouped_histograms

# Absolute error thresholds for the large-error report and the large-error histogram.
LARGE_ERROR_THRESHOLD = 20_000_000
CHART_LARGE_ERROR_THRESHOLD = 18_609_000


def with_errors(predictions: DataFrame) -> DataFrame:
    """Add ``abs_error`` and ``error_percent``, which is null where the actual value is 0."""
    return predictions.selectExpr(
        "*",
        "abs(predicted - actual) AS abs_error",
        "try_divide(100 * abs(predicted - actual), actual) AS error_percent",
    )


def error_summary(errors: DataFrame) -> DataFrame:
    """Compute the RMSE and the maximum and modal percentage error for each split.

    Errors are pre-aggregated so that no task holds an entire split. Ties for the mode resolve to
    the smallest value.
    """
    error_counts = errors.groupBy("split", "error_percent").agg(
        expr("count(*) AS n"), expr("sum(abs_error * abs_error) AS squares")
    )
    mode_expr = (
        "min(struct(-n, error_percent)) FILTER (WHERE error_percent IS NOT NULL)"
    )
    return error_counts.groupBy("split").agg(
        expr("sum(n) AS n_rows"),
        expr("sqrt(sum(squares) / sum(n)) AS rmse"),
        expr("max(error_percent) AS max_error_percent"),
        expr(f"({mode_expr}).error_percent AS modal_error_percent"),
    )


def large_errors(
    errors: DataFrame, threshold: float = LARGE_ERROR_THRESHOLD
) -> DataFrame:
    """Keep the rows whose absolute error exceeds ``threshold``."""
    return errors.filter(col("abs_error") > threshold)


def error_histograms(
    errors: DataFrame, threshold: float = CHART_LARGE_ERROR_THRESHOLD
) -> DataFrame:
    """Compute ten-bin histograms of the absolute and percentage errors for each split.

    ``large_error_percent`` is the percentage error where the absolute error exceeds ``threshold``.
    """
    large_error_percent = when(col("abs_error") > threshold, col("error_percent"))
    measures = [
        "abs_error",
        "error_percent",
        large_error_percent.alias("large_error_percent"),
    ]
    unpivoted = errors.select("split", *measures).unpivot(
        "split", None, "measure", "value"
    )
    return compute_grouped_histograms(unpivoted, ["split", "measure"])


def rmse_by_model(predictions: DataFrame, prediction_cols: Sequence[str]) -> DataFrame:
    """Compute the RMSE of each column in ``prediction_cols`` for each split."""
    unpivoted = predictions.unpivot(
        ["split", "actual"], list(prediction_cols), "model", "predicted"
    )
    rmse = expr("sqrt(avg(pow(predicted - actual, 2))) AS rmse")
    return unpivoted.groupBy("model", "split").agg(rmse)
