"""Load text exports into typed tables and quarantine malformed lines."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructType

from flowtide.functions.delimited import (
    parse_csv_fields,
    parse_tsv_fields,
    parse_bigint,
)
from flowtide.runtime import run_concurrently
from flowtide.sources import schemas
from flowtide.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The persisted result of loading an export.

    Attributes:
        stored: ``line_id`` and the typed values of each valid line.
        quarantined: The raw rejected lines, with the reason in ``status``:
            ``bad_shape``, ``bad_number`` or ``missing_value``.
        n_stored: Number of valid lines.
        n_rejected: Number of rejected lines.
    """

    stored: DataFrame
    quarantined: DataFrame
    n_stored: int
    n_rejected: int


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read export files as raw lines, in the schema that the loaders expect."""
    return spark.read.text(path).selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_name",
        "value AS raw_line",
    )


def load_flow_dump(lines: DataFrame, root: str) -> LoadResult:
    """Load tab-separated flow lines, which have no header and no quoting."""
    required_columns = [
        name for name in schemas.FLOW.names if name not in schemas.OPTIONAL_FLOW_COLUMNS
    ]
    return _load_lines(
        lines,
        root,
        schemas.FLOW,
        parse_tsv_fields("raw_line", len(schemas.FLOW)),
        required_columns,
    )


def load_attribute_dump(lines: DataFrame, root: str) -> LoadResult:
    """Load comma-separated endpoint lines; header lines are rejected wherever they appear."""
    fields = parse_csv_fields("raw_line", len(schemas.ATTRIBUTE))
    return _load_lines(
        lines, root, schemas.ATTRIBUTE, fields, ["attribute_id", "time_stamp"]
    )


def _parse_lines(
    lines: DataFrame,
    schema: StructType,
    fields: Column,
    required_columns: Sequence[str],
) -> DataFrame:
    """Parse lines and add ``status``; valid lines keep typed values, invalid ones raw text."""
    field_sql = {field.name: f"fields[{index}]" for index, field in enumerate(schema)}
    bigint_columns = [
        field.name for field in schema if field.dataType == schemas.BIGINT
    ]
    typed_columns = {
        name: parse_bigint(sql) if name in bigint_columns else expr(sql)
        for name, sql in field_sql.items()
    }
    has_bad_number = " OR ".join(
        f"({field_sql[name]} IS NOT NULL AND {name} IS NULL)" for name in bigint_columns
    )
    has_missing_value = " OR ".join(f"{name} IS NULL" for name in required_columns)
    status_sql = f"""
        CASE WHEN fields IS NULL THEN 'bad_shape'
             WHEN {has_bad_number} THEN 'bad_number'
             WHEN {has_missing_value} THEN 'missing_value'
             ELSE 'ok' END"""
    return (
        lines.withColumn("fields", fields)
        .withColumns(typed_columns)
        .withColumn("status", expr(status_sql))
        .selectExpr(
            "line_id",
            "file_name",
            "status",
            "if(status = 'ok', NULL, raw_line) AS raw_line",
            *(f"if(status = 'ok', {name}, NULL) AS {name}" for name in schema.names),
        )
    )


def _load_lines(
    lines: DataFrame,
    root: str,
    schema: StructType,
    fields: Column,
    required_columns: Sequence[str],
) -> LoadResult:
    """Parse the lines and write the store and quarantine partitions in a single pass."""
    spark = lines.sparkSession
    table_schema = StructType(
        [*schemas.DUMP, *schemas.columns(schemas.TEXT, "status"), *schema]
    )
    table = SnapshotTable(spark, root, table_schema)
    partition_expr = expr("if(status = 'ok', 'store', 'quarantine')")
    observation = Observation()
    observed_lines = lines.observe(observation, count("*").alias("n_lines"))
    staged_segments = table.stage(
        _parse_lines(observed_lines, schema, fields, required_columns),
        outcome=partition_expr,
    )
    stored, quarantined = (
        table.read(
            segment
            for segment in staged_segments
            if segment.label("outcome") == outcome
        )
        for outcome in ("store", "quarantine")
    )
    n_lines = observation.get["n_lines"]
    n_stored, n_rejected = run_concurrently(spark, [stored.count, quarantined.count])
    if n_stored + n_rejected != n_lines:
        raise RuntimeError(
            f"{n_stored} stored and {n_rejected} rejected of {n_lines} lines"
        )
    table.commit(staged_segments, n_stored=n_stored, n_rejected=n_rejected)
    level = logging.WARNING if n_rejected else logging.INFO
    log.log(level, "stored %d lines and rejected %d in %s", n_stored, n_rejected, root)
    return LoadResult(
        stored.select("line_id", *schema.names),
        quarantined.select(*schemas.DUMP.names, "status"),
        n_stored,
        n_rejected,
    )
