"""Output tables for report runs, where newer runs supersede older ones."""

import threading
from collections.abc import Callable, Sequence
from datetime import date
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from flowtide.sources.schemas import RUN_KEYS
from flowtide.sources.snapshots import Segment, SnapshotTable

# Deduplication keys: a table retains one run per key value.
PER_REPORT = ("report",)
PER_DATE = ("report", "run_date")
PER_ATTEMPT = RUN_KEYS


class Run(NamedTuple):
    """A single report run; ``attempt`` numbers the runs on the same date, starting at 1."""

    report: str
    run_date: date
    attempt: int


def run_of(segment: Segment) -> Run:
    """Return the run that wrote a segment."""
    run_date = date.fromisoformat(segment.label("run_date"))
    return Run(segment.label("report"), run_date, int(segment.label("attempt")))


def with_run_columns(df: DataFrame, run: Run) -> DataFrame:
    """Add the run's ``report``, ``run_date`` and ``attempt`` as literal columns."""
    return df.withColumns({name: lit(value) for name, value in run._asdict().items()})


class RunTable(SnapshotTable):
    """A table with one segment per run that retains the latest run for each ``keep`` key."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, keep: Sequence[str]
    ) -> None:
        super().__init__(spark, root, schema)
        self._width = len(keep)
        self._lock = threading.Lock()

    def runs(self) -> list[Run]:
        """Return the runs stored in the table."""
        return [run_of(segment) for segment in self.segments()]

    def read_date(self, run_date: date) -> DataFrame:
        """Read the output of each report's latest attempt on ``run_date``."""
        segments = [s for s in self.segments() if run_of(s).run_date == run_date]
        return self.read(
            {run_of(s).report: s for s in sorted(segments, key=run_of)}.values()
        )

    def deliver(
        self, df: DataFrame, run: Run, override: bool = False, **notes: int | None
    ) -> None:
        """Write the output of one run; with ``override``, overwrite the entire table."""
        self._admit(
            self.stage(with_run_columns(df, run), **run._asdict()),
            lambda _: override,
            **notes
        )

    def replace_date(self, df: DataFrame, run: Run) -> None:
        """Write the output of one run, replacing all attempts for the same report and date."""
        staged = self.stage(with_run_columns(df, run), **run._asdict())
        self._admit(staged, lambda other: other._replace(attempt=run.attempt) == run)

    def deliver_all(self, df: DataFrame) -> None:
        """Write multiple runs, identified by their run columns, and commit them oldest first.

        The data is written in a single pass regardless of the number of runs.
        """
        labels = {name: col(name) for name in RUN_KEYS}
        staged = self.stage(df.hint("rebalance", *RUN_KEYS), **labels)
        for _, batch in groupby(sorted(staged, key=self._recency), key=self._recency):
            self._admit(list(batch), lambda _: False)

    def _admit(
        self,
        staged: Sequence[Segment],
        should_replace: Callable[[Run], bool],
        **notes: int | None
    ) -> None:
        with self._lock:
            candidates = [
                *(s for s in self.segments() if not should_replace(run_of(s))),
                *staged,
            ]
            latest_by_key = {
                self._slot(s): s for s in sorted(candidates, key=self._recency)
            }
            self.commit(latest_by_key.values(), **notes)

    def _slot(self, segment: Segment) -> tuple:
        return run_of(segment)[: self._width]

    def _recency(self, segment: Segment) -> tuple:
        return run_of(segment)[self._width :]
