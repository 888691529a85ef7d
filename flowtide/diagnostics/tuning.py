"""Per-series tuning of the forecasting model's prior scales through backtesting."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, struct

from flowtide.operators.fits import VALIDATION
from flowtide.operators.forecasting import predict_additive
from flowtide.operators.scoring import with_errors
from flowtide.plans.report import Report
from flowtide.reports.frames import prepare_report_fits
from flowtide.runtime import checkpoint, materialize_result, union_all
from flowtide.settings import Settings
from flowtide.sources.snapshots import SnapshotTable
from flowtide.sources.warehouse import Warehouse

Priors = Sequence[tuple[float, float]]

# The (changepoint, seasonality) prior scales used by the reports.
PRIORS = ((0.2, 10.0), (0.1, 0.05), (0.03, 0.2), (0.2, 0.2))


def backtest_priors(
    report: Report, points: DataFrame, settings: Settings, priors: Priors = PRIORS
) -> DataFrame:
    """Backtest a report with each pair in ``priors``; ``setting`` is the pair's 1-based index.

    Returns each holdout point with its prediction and its series' ``test_mape``. ``best`` flags
    the setting with the lowest MAPE, or the first on ties. Series are grouped only once.
    """
    keys = list(report.keys)
    # Sum in time order so that identical predictions get identical floating-point scores.
    trial_window = Window.partitionBy(*keys, "setting").orderBy("ds")
    unbounded_window = trial_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    mape = avg("ape").over(unbounded_window)
    best_trial = F.min(struct("test_mape", "setting")).over(Window.partitionBy(keys))

    def evaluate_priors() -> DataFrame:
        fits = checkpoint(
            prepare_report_fits(report, points, settings).filter(
                f"kind = '{VALIDATION}'"
            )
        )
        models = (replace(report, priors=scales).model for scales in priors)
        predictions = union_all(
            predict_additive(fits, keys, model).withColumn("setting", lit(setting_id))
            for setting_id, model in enumerate(models, 1)
        )
        return (
            with_errors(predictions.repartition(*keys))
            .select(
                *keys, "setting", "ds", "y", "n_fit", "yhat", mape.alias("test_mape")
            )
            .withColumn("best", col("setting") == best_trial["setting"])
        )

    return materialize_result(points.sparkSession, evaluate_priors, "prior-trials")


def store_best_priors(
    warehouse: Warehouse, report: Report, trials: DataFrame, priors: Priors = PRIORS
) -> SnapshotTable:
    """Overwrite a report's priors table with each series' best scales and their ``test_mape``."""
    scales = lit([list(map(float, pair)) for pair in priors])[col("setting") - 1]
    best_priors = trials.filter("best").select(
        *report.keys,
        scales[0].alias("changepoint_scale"),
        scales[1].alias("season_scale"),
        "test_mape",
    )
    table_path = warehouse.path(f"reports/{report.name}/priors")
    table = SnapshotTable(warehouse.spark, table_path, best_priors.schema)
    table.replace(best_priors.distinct())
    return table
