"""Preparation of training data and prediction targets for forecasting models.

Each sufficiently long series produces two *fits*. The ``forecast`` fit trains on all points and
predicts the following steps. The ``valid`` fit is the backtest: it holds out the latest points and
predicts those that fall within the horizon. Outliers are removed separately for each fit.

A fits DataFrame has one row per fit: the series keys, ``kind``, the series length ``n_points``,
the training size ``n_fit``, and the ``history`` and ``targets`` arrays of (time_stamp, y).
If the history holds hourly means, ``repeats`` is the point count per hour; otherwise it is null.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, explode, expr, lit
from pyspark.sql.types import IntegralType

from flowtide.functions.quartiles import OutlierRule, outlier_threshold
from flowtide.operators.joins import lookup_join
from flowtide.operators.quantiles import select_quartile_values
from flowtide.operators.ranking import get_top_n_per_group
from flowtide.operators.series import group_points_by_series
from flowtide.runtime import materialize, repartition_for_compute

FORECAST = "forecast"
VALIDATION = "valid"

# Maximum flow rows per series to collect in a single task; over two years of hourly data.
MOST_PACKED_POINTS = 20_000


@dataclass(frozen=True)
class FitRules:
    """Settings for building fits from series.

    Attributes:
        step_ms: Interval between predicted points, in milliseconds.
        horizon: Number of steps to predict, and number of points to hold out.
        min_points: Minimum series length; shorter series are dropped.
        last_points: If set, only this many of the latest points are used.
        forecast_rule: Outlier rule for the forecast fit.
        valid_rule: Outlier rule for the backtest fit.
        min_fit_points: Minimum training points after outlier removal; a fit with fewer has no targets.
        divisor: Divisor that scales each value to ``y``.
    """

    step_ms: int
    horizon: int
    min_points: int
    last_points: int | None = None
    forecast_rule: str = OutlierRule.NONE
    valid_rule: str = OutlierRule.NONE
    min_fit_points: int = 2
    divisor: int | str = 1

    @staticmethod
    def chosen_by(key: str, rules: Mapping[str, "FitRules"]) -> "FitRules":
        """Merge rules into CASE expressions on column ``key``, so all series run in a single pass."""
        case_exprs = {}
        for name in ("forecast_rule", "valid_rule", "divisor"):
            when_clauses = " ".join(
                f"WHEN '{k}' THEN {getattr(rule_set, name)}"
                for k, rule_set in rules.items()
            )
            case_exprs[name] = f"(CASE {key} {when_clauses} END)"
        merged = {replace(rule_set, **case_exprs) for rule_set in rules.values()}
        if len(merged) != 1:
            raise ValueError(f"rules may differ only in {', '.join(case_exprs)}")
        return merged.pop()


def prepare_fits(
    points: DataFrame,
    keys: Sequence[str],
    rules: FitRules,
    kinds: Sequence[str] = (FORECAST, VALIDATION),
) -> DataFrame:
    """Build fits from series of bounded length, collecting only the required points into arrays."""
    if rules.last_points:
        points = get_latest_points(
            points, keys, max(rules.last_points, rules.min_points)
        ).drop("age")
    series = group_points_by_series(repartition_for_compute(points, keys), keys).filter(
        f"size(points) >= {rules.min_points}"
    )
    if rules.last_points:
        count = f"least(size(points), {rules.last_points})"
        series = series.withColumn("points", expr(f"slice(points, -{count}, {count})"))
    fits = (
        series.withColumn("kind", explode(lit(list(kinds))))
        .selectExpr(
            "*",
            "bigint(size(points)) AS n_points",
            f"size(points) - if(kind = '{VALIDATION}', {rules.horizon}, 0) AS n_seen",
        )
        .filter("n_seen > 0")
        .selectExpr(
            *keys,
            "kind",
            "n_points",
            "n_seen",
            "slice(points, 1, n_seen) AS seen",
            f"slice(points, n_seen + 1, {rules.horizon}) AS held_out",
            "points[n_seen - 1].time_stamp AS last_seen",
        )
        .withColumn("ranked", expr("sort_array(seen.value)"))
        .withColumn("threshold", _build_threshold_column(points, rules, "n_seen"))
        .withColumn(
            "kept", expr("filter(seen, p -> threshold IS NULL OR p.value < threshold)")
        )
        .selectExpr(
            "*", "bigint(size(kept)) AS n_fit", "CAST(NULL AS array<bigint>) AS repeats"
        )
    )
    return _with_history_and_targets(fits, keys, rules)


def prepare_row_fits(
    points: DataFrame, keys: Sequence[str], rules: FitRules
) -> DataFrame:
    """Build fits from series with one point per flow row; the keys must not be null.

    The time range doesn't bound the size of these series, so they are counted first. The rare
    series too large for one task gets equivalent fits from distributed aggregation and ranking.
    """
    if rules.last_points:
        raise ValueError("last_points needs series with one point per step")
    oversized_keys = (
        points.groupBy(*keys)
        .count()
        .filter(f"count > {MOST_PACKED_POINTS}")
        .select(*keys)
    )
    if oversized_keys.isEmpty():
        return prepare_fits(points, keys, rules)
    oversized_keys = materialize(oversized_keys, "oversized-series")
    regular_fits = prepare_fits(
        lookup_join(points, oversized_keys, keys, "anti"), keys, rules
    )
    large_fits = _prepare_large_fits(
        lookup_join(points, oversized_keys, keys, "semi"), keys, rules
    )
    return regular_fits.unionByName(large_fits)


def get_latest_points(points: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Return the latest ``count`` points per series by time, then value; ``age`` 1 is the latest."""
    return get_top_n_per_group(
        points, keys, [desc("time_stamp"), desc("value")], count, "age"
    )


def _prepare_large_fits(
    points: DataFrame, keys: Sequence[str], rules: FitRules
) -> DataFrame:
    """Build fits without collecting a whole series in one task; the history holds hourly means."""
    fit_keys = [*keys, "kind"]
    holdout = materialize(
        get_latest_points(points, keys, rules.horizon).drop("age"), "held-out"
    )
    # A count of -1 cancels each held-out point from the backtest's training data.
    signed_points = points.selectExpr(
        "*", f"explode(array('{FORECAST}', '{VALIDATION}')) AS kind", "1 AS copies"
    ).unionByName(holdout.selectExpr("*", f"'{VALIDATION}' AS kind", "-1 AS copies"))
    sum_copies = expr("sum(copies) AS copies")
    train_points = (
        signed_points.groupBy(*fit_keys, "time_stamp", "value")
        .agg(sum_copies)
        .filter("copies > 0")
    )
    train_points = materialize(train_points, "seen-points")

    quartile_values = select_quartile_values(
        train_points.groupBy(*fit_keys, "value").agg(sum_copies), fit_keys
    )
    thresholds = quartile_values.select(
        *fit_keys, _build_threshold_column(points, rules, "n_values").alias("threshold")
    )
    hourly_means = (
        lookup_join(train_points, materialize(thresholds, "thresholds"), fit_keys)
        .withColumn("n_kept", expr("if(value >= threshold, 0, copies)"))
        .groupBy(*fit_keys, "time_stamp")
        .agg(
            sum_copies,
            expr("sum(n_kept) AS n_kept"),
            expr("try_divide(sum(double(value) * n_kept), sum(n_kept)) AS value"),
        )
    )
    hourly_point_expr = "if(n_kept > 0, struct(time_stamp, value, n_kept), NULL)"
    fits = hourly_means.groupBy(*fit_keys).agg(
        expr(
            f"sum(copies) + if(kind = '{VALIDATION}', {rules.horizon}, 0) AS n_points"
        ),
        expr("sum(n_kept) AS n_fit"),
        expr("max(time_stamp) AS last_seen"),
        expr(f"sort_array(collect_list({hourly_point_expr})) AS kept"),
    )
    holdout_by_series = group_points_by_series(holdout, keys).withColumnRenamed(
        "points", "held_out"
    )
    fits = fits.filter(f"n_points >= {rules.min_points}").join(
        holdout_by_series, list(keys)
    )
    return _with_history_and_targets(
        fits.withColumn("repeats", col("kept.n_kept")), keys, rules
    )


def _build_threshold_column(points: DataFrame, rules: FitRules, count: str) -> Column:
    is_integral = isinstance(points.schema["value"].dataType, IntegralType)
    rule_expr = f"if(kind = '{VALIDATION}', {rules.valid_rule}, {rules.forecast_rule})"
    return outlier_threshold("ranked", count, rule_expr, is_integral)


def _with_history_and_targets(
    fits: DataFrame, keys: Sequence[str], rules: FitRules
) -> DataFrame:
    """Build scaled history and targets; the horizon starts at the last point, even if it's an outlier."""
    scale_point = (
        f"p -> struct(p.time_stamp AS time_stamp, p.value / {rules.divisor} AS y)"
    )
    within_horizon = (
        f"p.time_stamp - last_seen BETWEEN 1 AND {rules.horizon * rules.step_ms}"
    )
    future_point = (
        f"struct(last_seen + step * {rules.step_ms}L AS time_stamp, double(NULL) AS y)"
    )
    targets_expr = f"""
        CASE WHEN n_fit < {rules.min_fit_points} THEN array()
             WHEN kind = '{VALIDATION}' THEN transform(filter(held_out, p -> {within_horizon}), {scale_point})
             ELSE transform(sequence(1, {rules.horizon}), step -> {future_point}) END"""
    return fits.selectExpr(
        *keys,
        "kind",
        "n_points",
        "n_fit",
        f"transform(kept, {scale_point}) AS history",
        "repeats",
        f"{targets_expr} AS targets",
    )
