"""Helpers for building small test tables and comparing results. All rows built here are synthetic."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowtide.functions.epoch import HOUR_MS
from flowtide.sources import schemas

# Monday, 2024-01-01, at midnight UTC.
START_MS = 1_704_067_200_000


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def stop(*_args, **_kwargs):
    raise SimulatedCrash


def hour_to_millis(hour: int) -> int:
    """Convert an hour offset from `START_MS` to epoch milliseconds."""
    return START_MS + hour * HOUR_MS


def millis_to_datetime(millis: int) -> datetime:
    """Convert epoch milliseconds to a naive UTC datetime, as returned by `collect_sorted_rows`."""
    return datetime.fromtimestamp(millis / 1000, UTC).replace(tzinfo=None)


def flow(hour: int, **overrides) -> dict:
    defaults = {"source": "s1", "target_address": "t1/", "application": "DNS"}
    return {
        **defaults,
        **dict.fromkeys(schemas.TRAFFIC_MEASURES, 1),
        "time_stamp": hour_to_millis(hour),
        **overrides,
    }


def make_attribute_row(attribute_id: int, hour: int = 0, **overrides) -> dict:
    return {
        "attribute_id": attribute_id,
        "time_stamp": hour_to_millis(hour),
        **overrides,
    }


def make_usage_row(hour: int, **overrides) -> dict:
    defaults = dict.fromkeys(
        ["source", "target_type", "target", "subtarget", "user_data"], "x"
    )
    return {
        **defaults,
        **dict.fromkeys(schemas.USAGE_MEASURES, 1),
        "time_stamp": hour_to_millis(hour),
        **overrides,
    }


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_flows_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, rows, schemas.FLOW)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.pop(name, []), schema), data_dir / f"{name}.parquet"
        )
    assert not tables
    return str(data_dir)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sorted(
        zip(*(column.to_pylist() for column in columns), strict=True), key=_sort_key
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in schemas.INPUT_TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance and other values exactly."""
    assert len(actual) == len(expected)
    pairs = zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    )
    for actual_row, expected_row in pairs:
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def assert_matches_sql(actual: pa.Table, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB result for `sql`."""
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]
