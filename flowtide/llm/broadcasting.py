"""Apply a broadcast model to a text column."""

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from flowtide.llm.arrays import SLICE_BYTES, slice_batches

Model = TypeVar("Model")


def make_model_udf(
    spark: SparkSession,
    load_model: Callable[[], Model],
    transform: Callable[[Model, pa.Array], pa.Array],
    return_type: DataType | str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Return an Arrow UDF that loads a model once per task and applies it to each input slice.

    ``load_model`` is broadcast along with its closure, so the caller must bound the closure's size.
    """
    # A plain broadcast pickles classes by reference, and executors may not have them installed.
    broadcast_loader = spark.sparkContext.broadcast(cloudpickle.dumps(load_model))

    @arrow_udf(return_type)
    def apply_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = pickle.loads(broadcast_loader.value)()
        for values in slice_batches(batches, slice_bytes):
            yield transform(model, values)

    # Mark as nondeterministic so a downstream filter on the result does not run the model twice.
    return apply_model.asNondeterministic()
