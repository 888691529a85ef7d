"""Feature engineering: clean, split and encode usage rows as numeric model input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from flowtide.functions.epoch import calendar_columns
from flowtide.operators.joins import lookup_join
from flowtide.operators.ranking import with_preceding_row_count
from flowtide.profiling.usage import drop_total_rows
from flowtide.sources.schemas import BIGINT, TEXT, USAGE, USAGE_MEASURES, columns
from flowtide.sources.snapshots import SnapshotTable

LABEL = "app_rsp_time"
TEXT_FEATURES = ("source", "target_type", "target", "subtarget", "user_data")

# Maps each feature name to its column in the encoded DataFrame.
FEATURES = {
    **{name: name for name in (*USAGE_MEASURES, "hour", "weekday") if name != LABEL},
    **{name: f"{name}_code" for name in TEXT_FEATURES},
}

UNKNOWN_CODE = -1

_CODEBOOK_SCHEMA = StructType(
    columns(TEXT, "feature", "text") + columns(BIGINT, "code")
)


def drop_incomplete_rows(usage: DataFrame) -> DataFrame:
    """Drop total rows and rows with missing values in any column the models use."""
    return drop_total_rows(usage).dropna(
        subset=[name for name in USAGE.names if name != "zone"]
    )


def with_split(
    df: DataFrame, hash_cols: Sequence[str], seed: int = 0, test_percent: int = 30
) -> DataFrame:
    """Add a ``split`` column (``train`` or ``test``) based on a hash of ``hash_cols``.

    Unlike a random number, the hash doesn't depend on row order, file layout or task retries.
    """
    bucket_expr = f"pmod(xxhash64({seed}, {', '.join(hash_cols)}), 100)"
    return df.withColumn(
        "split", expr(f"if({bucket_expr} < {test_percent}, 'test', 'train')")
    )


def with_model_split(df: DataFrame, seed: int = 0) -> DataFrame:
    """Add a train/test split, excluding the label from the hash to avoid label leakage."""
    return with_split(df, [name for name in USAGE.names if name != LABEL], seed)


class Codebook:
    """A lookup table mapping each text feature's values to zero-based codes in code point order."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = SnapshotTable(spark, root, _CODEBOOK_SCHEMA)

    @classmethod
    def build(cls, df: DataFrame, root: str) -> "Codebook":
        """Build and save a codebook from the values in ``df``, in one scan for all features."""
        distinct_values = df.unpivot(
            [], list(TEXT_FEATURES), "feature", "text"
        ).distinct()
        indexed = with_preceding_row_count(distinct_values, ["feature"], ["text"])
        return cls._write(indexed.withColumnRenamed("rows_before", "code"), root)

    def copy_to(self, root: str) -> "Codebook":
        """Copy the codebook to another folder."""
        return self._write(self._table.read(), root)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the calendar and code columns of `FEATURES`; unseen values get `UNKNOWN_CODE`."""
        joined = df
        for name in TEXT_FEATURES:
            # Read each feature separately so small lookups are broadcast even if another is huge.
            feature_codes = self._table.read_labelled("feature", name)
            lookup = feature_codes.selectExpr(
                f"text AS {name}", f"code AS {FEATURES[name]}"
            )
            joined = lookup_join(joined, lookup, [name], fact_keys=df)
        encoded = joined.fillna(
            UNKNOWN_CODE, [FEATURES[name] for name in TEXT_FEATURES]
        )
        return encoded.withColumns(calendar_columns())

    @classmethod
    def _write(cls, codes: DataFrame, root: str) -> "Codebook":
        codebook = cls(codes.sparkSession, root)
        codebook._table.replace(codes, feature=col("feature"))
        return codebook
