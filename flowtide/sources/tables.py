"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from flowtide.sources.schemas import INPUT_TABLES, conform_to_schema


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(get_table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an upstream table for ingestion and conform it to its declared schema.

    A missing column raises an error; passing the schema to the reader would fill it with nulls.
    """
    return conform_to_schema(
        spark.read.parquet(get_table_path(data_dir, name)), INPUT_TABLES[name]
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # The file source requires a directory or a glob. This glob also matches a single file.
    path_glob = get_table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(INPUT_TABLES[name])
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(path_glob)
