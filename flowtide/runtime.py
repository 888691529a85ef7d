"""Spark utilities shared by all jobs: intermediate data, size estimates and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowtide.sources.folder import Folder

Result = TypeVar("Result")

_BYTES_PER_BUSY_TASK = 8 << 20

# Scratch directories created within the innermost `scratch_scope`.
_scratch_dirs: ContextVar[list[str]] = ContextVar("scratch_folders")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data, shared by all executors.

    Uses ``spark.checkpoint.dir`` or the context's existing checkpoint directory. If neither is
    set, local sessions fall back to a temporary directory and other sessions raise an error.
    """
    sc = spark.sparkContext
    existing_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or existing_dir
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="flowtide-")
    if not existing_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the data that `checkpoint` and `materialize` wrote in this scope.

    Write outputs before exiting; DataFrames created in the scope must not be read afterwards.
    """
    created_dirs: list[str] = []
    token = _scratch_dirs.set(created_dirs)
    try:
        yield
    finally:
        _scratch_dirs.reset(token)
        for path in created_dirs:
            parent, _, name = path.rpartition("/")
            Folder(spark, parent).remove(name)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, preserving its partitioning."""
    get_checkpoint_dir(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    _register_scratch_dir(
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


def materialize(frame: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``frame`` as Parquet to give downstream reads pruning and size statistics."""
    return materialize_result(frame.sparkSession, lambda: frame, prefix)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the DataFrame returned by ``build`` and clean up its intermediate data."""
    path = _register_scratch_dir(new_folder(spark, prefix))
    with scratch_scope(spark):
        frame = build()
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for ``frame`` without triggering a Spark job."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(frame: DataFrame) -> bool:
    """Return whether ``frame`` fits within the session's broadcast join threshold."""
    return (
        estimate_size_bytes(frame)
        <= _get_sql_conf(frame.sparkSession).autoBroadcastJoinThreshold()
    )


def materialize_unless_broadcastable(frame: DataFrame, prefix: str) -> DataFrame:
    """Materialize a lookup table unless it is already known to be small enough to broadcast.

    The optimizer assumes an aggregate is as large as its input, even though it is often tiny.
    """
    return frame if can_broadcast(frame) else materialize(frame, prefix)


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    return max(
        _get_sql_conf(spark).numShufflePartitions(),
        spark.sparkContext.defaultParallelism,
    )


def repartition_for_compute(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` into at least one partition per core for compute-intensive work.

    Adaptive query execution sizes partitions by input bytes and would otherwise coalesce them.
    """
    spark = frame.sparkSession
    partitions_by_size = min(
        estimate_size_bytes(frame) // _BYTES_PER_BUSY_TASK, get_parallelism(spark)
    )
    return frame.repartition(
        max(partitions_by_size, spark.sparkContext.defaultParallelism), *keys
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], at_once: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows without starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _register_scratch_dir(path: str) -> str:
    _scratch_dirs.get([]).append(path)
    return path


def _get_sql_conf(spark: SparkSession):
    """Return the session's JVM ``SQLConf``, which resolves units and fallback values."""
    return spark._jsparkSession.sessionState().conf()
