"""File formats with the read and write options needed for lossless round trips."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

UTC_TEXT_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX"}

_CSV_OPTIONS = {
    **UTC_TEXT_OPTIONS,
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with its write and read options."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def gzipped(self) -> "FileFormat":
        """Return this text format with gzip compression, which readers detect from ``.gz``."""
        gzip_options = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
        return replace(self, write_options={**self.write_options, **gzip_options})

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` to a new directory; fail without overwriting if the path exists."""
        writer = df.write.format(self.name).options(**self.write_options)
        (writer.partitionBy(*partition_by) if partition_by else writer).save(path)

    def read(
        self, spark: SparkSession, schema: StructType | None, *paths: str
    ) -> DataFrame:
        """Read files with an explicit schema, or infer one in an extra pass if it is ``None``."""
        reader = spark.read.format(self.name).options(**self.read_options)
        reader = (
            reader.option("inferSchema", True)
            if schema is None
            else reader.schema(schema)
        )
        return reader.load(list(paths))


PARQUET = FileFormat("parquet")

JSON = FileFormat(
    "json", {**UTC_TEXT_OPTIONS, "ignoreNullFields": "false"}, UTC_TEXT_OPTIONS
)

# Standard CSV writes null as an empty field and the empty string as "". With an empty nullValue,
# the reader would parse both as null, so use a random sentinel that appears in no file.
CSV = FileFormat(
    "csv",
    _CSV_OPTIONS,
    {**_CSV_OPTIONS, "multiLine": "true", "nullValue": uuid.uuid4().hex},
)
