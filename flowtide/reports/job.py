"""Run reports and write their outputs to the warehouse."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from flowtide.operators.fits import FORECAST, VALIDATION
from flowtide.operators.series import (
    Aggregation,
    sort_series_within_partitions,
    with_chart_columns,
)
from flowtide.plans.report import Report
from flowtide.reports.frames import ReportFrames, report_frames
from flowtide.reports.inputs import (
    ReportInputs,
    group_by_scan,
    hourly_table,
    get_report_points,
)
from flowtide.runtime import (
    create_literal_df,
    materialize,
    run_concurrently,
    scratch_scope,
    union_all,
)
from flowtide.settings import Settings
from flowtide.sources import schemas
from flowtide.sources.formats import CSV
from flowtide.sources.run_tables import (
    PER_ATTEMPT,
    PER_DATE,
    PER_REPORT,
    Run,
    RunTable,
    with_run_columns,
)
from flowtide.sources.schemas import BIGINT, DOUBLE, TEXT, TIMESTAMP, columns
from flowtide.sources.snapshots import SnapshotTable
from flowtide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class ReportTables:
    """The output tables of one report."""

    def __init__(self, warehouse: Warehouse, report: Report) -> None:
        spark = warehouse.spark
        root = warehouse.path(f"reports/{report.name}")
        key_fields = columns(TEXT, *report.keys) + columns(TIMESTAMP, "ds")
        value_type = DOUBLE if report.metric.rollup is Aggregation.MEAN else BIGINT
        point_fields = (
            columns(DOUBLE, "y")
            + columns(BIGINT, "time_stamp")
            + columns(value_type, "value")
        )
        prediction_fields = (
            key_fields + columns(BIGINT, "n_fit") + columns(DOUBLE, "yhat")
        )
        validation_fields = prediction_fields + columns(DOUBLE, "y", "error", "ape")
        score_retention = PER_DATE if report.mode.dated else PER_ATTEMPT

        self.report = report
        self.data = SnapshotTable(
            spark, f"{root}/data", StructType(key_fields + point_fields)
        )
        self.valid = SnapshotTable(
            spark, f"{root}/valid", StructType(validation_fields)
        )
        self.forecast = RunTable(
            spark,
            f"{root}/forecast",
            StructType(schemas.RUN_COLUMNS + prediction_fields),
            PER_REPORT,
        )
        self.scores = RunTable(spark, f"{root}/scores", schemas.SCORE, score_retention)

    def csv(self, output: str) -> SnapshotTable:
        """Return the gzipped CSV copy of one of the four outputs."""
        table = getattr(self, output)
        return SnapshotTable(
            table.spark, f"{table.folder.root}_csv", table.schema, CSV.gzipped()
        )

    def next_run(self, settings: Settings) -> Run:
        """Return the next run, incrementing the highest attempt written for the run date."""
        previous_runs = (*self.forecast.runs(), *self.scores.runs())
        attempts = [
            run.attempt for run in previous_runs if run.run_date == settings.run_date
        ]
        return Run(self.report.code, settings.run_date, max(attempts, default=0) + 1)

    def predictions(self) -> DataFrame:
        """Return the union of the stored backtest and forecast, labeled by ``kind``."""
        validation = self.valid.read().withColumn("kind", lit(VALIDATION))
        forecast = self.forecast.read().withColumn("kind", lit(FORECAST))
        combined = union_all([validation, forecast])
        return combined.select(*self.report.keys, "kind", "ds", "y", "n_fit", "yhat")


@dataclass(frozen=True)
class RunResult:
    """The names of a run's completed reports, and its exceptions keyed by report name."""

    finished: tuple[str, ...]
    failed: dict[str, Exception]

    def raise_failures(self) -> None:
        """Raise an ``ExceptionGroup`` if any report failed."""
        if self.failed:
            names = ", ".join(self.failed)
            raise ExceptionGroup(f"reports failed: {names}", list(self.failed.values()))


def run_report(
    report: Report,
    inputs: ReportInputs,
    warehouse: Warehouse,
    settings: Settings,
    hourly: DataFrame | None = None,
) -> ReportTables:
    """Run one report and write its tables, reusing a precomputed ``hourly`` table if given.

    Flows are aggregated once into the data table, which the model then reads. No output is
    committed until all series are fitted. The run duration is written last and serves as the
    completion marker. The run's intermediate data is cleaned up.
    """
    start_time = time.monotonic()
    tables = ReportTables(warehouse, report)
    run = tables.next_run(settings)
    with scratch_scope(warehouse.spark):
        if hourly is None:
            hourly = sort_series_within_partitions(
                hourly_table([report], inputs, settings), report.keys
            )
        _fit_and_publish(
            tables, get_report_points(report, hourly), run, settings, start_time
        )

    duration = create_literal_df(
        warehouse.spark, [(_elapsed_minutes(start_time),)], "minutes double"
    )
    write_duration = (
        warehouse.run_times.replace_date
        if report.mode.dated
        else warehouse.run_times.deliver
    )
    write_duration(duration, run._replace(report=report.name))
    return tables


def run_reports(
    reports: Sequence[Report],
    inputs: ReportInputs,
    warehouse: Warehouse,
    settings: Settings,
    hourly_provider: Callable[[Sequence[Report]], DataFrame] | None = None,
) -> RunResult:
    """Run reports concurrently; a failure in one doesn't stop the others.

    Reports are grouped to share scans. If given, ``hourly_provider`` supplies each group's
    hourly table.
    """
    previous_runs = warehouse.run_times.runs() if settings.resume else []
    completed = {
        run.report for run in previous_runs if run.run_date == settings.run_date
    }

    def try_run_report(
        report: Report, hourly: DataFrame | None
    ) -> dict[str, Exception]:
        try:
            run_report(report, inputs, warehouse, settings, hourly)
        except Exception as error:
            log.exception("report %s failed", report.name)
            return {report.name: error}
        log.info("report %s finished", report.name)
        return {}

    def run_group(group: Sequence[Report]) -> list[dict[str, Exception]]:
        hourly = None
        try:
            if hourly_provider:
                hourly = hourly_provider(group)
            elif len(group) > 1:
                sorted_hourly = sort_series_within_partitions(
                    hourly_table(group, inputs, settings), group[0].keys
                )
                hourly = materialize(sorted_hourly, "hourly-metrics")
        except Exception:
            log.exception(
                "the scan shared by %s failed; each tries alone",
                [r.name for r in group],
            )
        return run_concurrently(
            warehouse.spark, [partial(try_run_report, r, hourly) for r in group]
        )

    groups = group_by_scan(report for report in reports if report.name not in completed)
    with scratch_scope(warehouse.spark):
        results = run_concurrently(
            warehouse.spark, [partial(run_group, group) for group in groups]
        )
    failed = {
        name: error
        for group in results
        for errors in group
        for name, error in errors.items()
    }
    return RunResult(tuple(r.name for r in reports if r.name not in failed), failed)


def _fit_and_publish(
    tables: ReportTables,
    points: DataFrame,
    run: Run,
    settings: Settings,
    start_time: float,
) -> None:
    report, writes = tables.report, []
    if settings.write_outputs:
        staged = tables.data.stage(with_chart_columns(points, report.metric.divisor))
        points = tables.data.read(staged).select(points.columns)
        writes.append(partial(tables.data.commit, staged))
    else:
        points = materialize(points, "points")
    frames = report_frames(report, points, settings)
    literal_columns = {
        key: lit(None) for key in schemas.SERIES_KEYS if key not in report.keys
    }
    literal_columns["total_run_time"] = lit(_elapsed_minutes(start_time))
    frames = frames._replace(scores=frames.scores.withColumns(literal_columns))
    run_concurrently(
        points.sparkSession,
        [*_build_write_actions(tables, frames, run, settings), *writes],
    )


def _build_write_actions(
    tables: ReportTables, frames: ReportFrames, run: Run, settings: Settings
) -> list[Callable[[], None]]:
    """Return the independent write actions to run after fitting."""
    mode = tables.report.mode
    writes = [
        partial(tables.scores.deliver, frames.scores, run, settings.override_scores)
    ]
    if not settings.write_outputs:
        return [
            partial(
                writes[0],
                **_count_series_and_points(tables.report, frames.data, settings),
            )
        ]
    overwrite_forecast = settings.override_forecast or not mode.dated
    writes.append(
        partial(tables.forecast.deliver, frames.forecast, run, overwrite_forecast)
    )
    writes.append(partial(tables.valid.replace, frames.valid))
    if mode.exports_csv:
        for output, df in frames._asdict().items():
            writes.append(
                partial(tables.csv(output).replace, with_run_columns(df, run))
            )
    return writes


def _count_series_and_points(
    report: Report, data: DataFrame, settings: Settings
) -> dict[str, int]:
    """Count series meeting the minimum length and their points, for runs that store no data."""
    lengths = data.dropna(subset=list(report.keys)).groupBy(*report.keys).count()
    eligible_series = lengths.filter(
        col("count") >= report.fit_rules(settings).min_points
    )
    totals = eligible_series.selectExpr(
        "count(*) AS n_series", "coalesce(sum(count), 0) AS n_points"
    )
    return totals.first().asDict()


def _elapsed_minutes(start_time: float) -> float:
    return round((time.monotonic() - start_time) / 60, 2)
