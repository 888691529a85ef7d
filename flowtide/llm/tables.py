"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flowtide.sources.tables import get_table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with an explicit schema."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        get_table_path(data_dir, "documents")
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 ``quality`` and ``toxic`` labels, which cover a subset of the documents."""
    return spark.read.parquet(get_table_path(data_dir, "labels")).select(
        "doc_id", "quality", "toxic"
    )
