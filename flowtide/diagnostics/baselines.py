"""Baselines for the forecasting model, and diagnostics for its inputs and fitted components."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr
from pyspark.sql.types import IntegralType

from flowtide.functions.quartiles import OutlierRule, outlier_threshold
from flowtide.models.additive import COMPONENTS, AdditiveModel
from flowtide.operators.fits import FORECAST, FitRules, get_latest_points, prepare_fits
from flowtide.operators.forecasting import predict_additive
from flowtide.operators.joins import lookup_join
from flowtide.operators.scoring import score
from flowtide.operators.series import group_points_by_series
from flowtide.runtime import materialize_unless_broadcastable

_RULE_COLUMNS = {
    "y_median_rule": OutlierRule.MEDIAN,
    "y_quartile_rule": OutlierRule.UPPER_QUARTILE,
}


def compare_outlier_rules(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each point's value ``y``, plus one column per rule with outliers set to null."""
    is_integral = isinstance(points.schema["value"].dataType, IntegralType)
    thresholds = {
        name: outlier_threshold("ranked", "size(ranked)", rule, is_integral)
        for name, rule in _RULE_COLUMNS.items()
    }
    return (
        group_points_by_series(points, keys)
        .withColumn("ranked", expr("sort_array(points.value)"))
        .withColumns(thresholds)
        .selectExpr(*keys, *thresholds, "inline(points)")
        .selectExpr(
            *keys,
            "timestamp_millis(time_stamp) AS ds",
            "value AS y",
            *(f"if(value >= {name}, NULL, value) AS {name}" for name in thresholds),
        )
    )


def score_mean_baseline(
    points: DataFrame, keys: Sequence[str], rules: FitRules
) -> DataFrame:
    """Score a baseline that predicts the training mean for every holdout point.

    Only each series' total and latest points are needed, so this scales to series of any length.
    Returns ``series_length``, ``train_mean`` and the columns from `score`.
    """
    totals = points.groupBy(*keys).agg(
        expr("count(*) AS series_length"), expr("sum(value) AS total")
    )
    eligible_series = materialize_unless_broadcastable(
        totals.filter(f"series_length >= {rules.min_points}"), "totals"
    )
    latest_points = get_latest_points(
        lookup_join(points, eligible_series, keys, "inner"), keys, rules.horizon + 1
    )
    is_holdout = f"age <= {rules.horizon}"
    series_window = f"OVER (PARTITION BY {', '.join(keys)})"
    train_total = f"total - sum(if({is_holdout}, value, 0)) {series_window}"
    predictions = latest_points.selectExpr(
        *keys,
        "series_length",
        f"value / {rules.divisor} AS y",
        f"try_divide({train_total}, series_length - {rules.horizon}) / {rules.divisor} AS yhat",
        f"time_stamp - max(if({is_holdout}, NULL, time_stamp)) {series_window} AS ahead",
    ).filter(f"ahead BETWEEN 1 AND {rules.horizon * rules.step_ms}")
    scores = score(predictions, [*keys, "series_length", "yhat"])
    return scores.withColumnRenamed("yhat", "train_mean")


def compute_skill_scores(
    model_scores: DataFrame, baseline_scores: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare a model with `score_mean_baseline`; ``skill`` is the relative reduction in RMSE."""
    model_metrics = model_scores.select(
        *keys, "series_length", "test_rmse", "test_mape"
    )
    baseline_metrics = baseline_scores.selectExpr(
        *keys, "test_rmse AS mean_rmse", "test_mape AS mean_mape"
    )
    joined = model_metrics.join(baseline_metrics, list(keys))
    return joined.withColumn("skill", expr("1 - try_divide(test_rmse, mean_rmse)"))


def compute_model_components(
    points: DataFrame, keys: Sequence[str], rules: FitRules, model: AdditiveModel
) -> DataFrame:
    """Return the fitted trend and seasonal components over each series' history and horizon."""
    fits = prepare_fits(points, keys, rules, [FORECAST])
    full_range_fits = fits.withColumn("targets", concat("history", "targets"))
    return predict_additive(full_range_fits, keys, model).select(
        *keys, "ds", "y", *COMPONENTS, "yhat"
    )
