"""Snapshot tables with atomic commits, so an interrupted write never exposes partial results.

Spark's overwrite mode deletes existing data before writing. Here, each write goes to a new
directory, and a small commit file then lists the directories (segments) that make up the table::

    <root>/data/<write id>/by_run_date=2024-04-07/part-*.parquet
    <root>/commits/0000000012.json

A table supports a single writer and any number of concurrent readers.
"""

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from urllib.parse import quote, quote_plus, unquote, unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import url_encode
from pyspark.sql.types import StructType

from flowtide.sources.folder import Folder
from flowtide.sources.formats import PARQUET, FileFormat
from flowtide.sources.schemas import TEXT, columns, conform_to_schema

COMMITS_DIR = "commits"

_PARTITION_PREFIX = "by_"
_DEFAULT_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Segment:
    """An immutable directory of data files."""

    path: str

    def label(self, name: str) -> str:
        """Return the segment's value for the partition key ``name``."""
        partition_values = dict(
            part.split("=", 1) for part in self.path.split("/") if "=" in part
        )
        encoded = partition_values[_PARTITION_PREFIX + name]
        return (
            ""
            if encoded == _DEFAULT_PARTITION_VALUE
            else unquote_plus(unquote(encoded))
        )


@dataclass(frozen=True)
class Snapshot:
    """The state of a table as of one commit; ``notes`` holds the commit metadata."""

    version: int = 0
    segments: tuple[Segment, ...] = ()
    notes: Mapping[str, int | None] = field(default_factory=dict)


class SnapshotTable:
    """A table with an explicit schema, modified only through atomic commits."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        file_format: FileFormat = PARQUET,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, root)
        self._format = file_format
        self._known: Snapshot | None = None
        self._written: set[Segment] = set()

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        if self._known is None or self.folder.exists(
            _get_commit_path(self._known.version + 1)
        ):
            self._known = self._load_newest()
        return self._known

    def exists(self) -> bool:
        """Return whether the table has any commits; files from interrupted writes are ignored."""
        return self.snapshot().version > 0

    def segments(self) -> tuple[Segment, ...]:
        """Return the segments in the current snapshot."""
        return self.snapshot().segments

    def paths(self) -> list[str]:
        """Return the data directories in the current snapshot, for use by external tools."""
        return [self.folder.path(segment.path) for segment in self.segments()]

    def read(self, segments: Iterable[Segment] | None = None) -> DataFrame:
        """Read the table or the given segments; later commits do not affect the DataFrame."""
        selected_segments = self.segments() if segments is None else segments
        paths = [self.folder.path(segment.path) for segment in selected_segments]
        return self._format.read(self.spark, self.schema, *paths)

    def read_labelled(self, name: str, value: str) -> DataFrame:
        """Read only the segments whose partition key ``name`` equals ``value``."""
        return self.read(
            segment for segment in self.segments() if segment.label(name) == value
        )

    def stage(self, df: DataFrame, **partition_spec: object) -> list[Segment]:
        """Write ``df`` to new segments, which stay invisible to readers until committed.

        Each value in ``partition_spec`` is either a constant (static partition) or a column that
        produces one segment per distinct value (dynamic partition).
        """
        dynamic_cols = {
            _PARTITION_PREFIX + name: url_encode(value.cast("string"))
            for name, value in partition_spec.items()
            if isinstance(value, Column)
        }
        static_dirs = [
            f"{_PARTITION_PREFIX}{name}={quote(quote_plus(str(value)))}"
            for name, value in partition_spec.items()
            if not isinstance(value, Column)
        ]
        write_dir = f"data/{uuid.uuid4().hex}"
        segment_paths = ["/".join([write_dir, *static_dirs])]
        schema = StructType([*self.schema, *columns(TEXT, *dynamic_cols)])
        output_df = conform_to_schema(
            df.withColumns(dynamic_cols) if dynamic_cols else df, schema
        )
        self._format.write(
            output_df, self.folder.path(segment_paths[0]), list(dynamic_cols)
        )
        for partition_col in dynamic_cols:
            segment_paths = [
                f"{parent}/{name}"
                for parent in segment_paths
                for name in self.folder.names(parent)
                if name.startswith(f"{partition_col}=")
            ]
        if not segment_paths:
            self.folder.remove(write_dir)
        staged = [Segment(path) for path in segment_paths]
        self._written.update(staged)
        return staged

    def commit(self, segments: Iterable[Segment], **notes: int | None) -> None:
        """Commit ``segments`` as the full table contents, merging ``notes`` into the metadata."""
        self._follow(self.snapshot(), segments, notes)

    def swap(
        self, old: Iterable[Segment], new: Iterable[Segment], **notes: int | None
    ) -> None:
        """Atomically replace the ``old`` segments with ``new``, keeping all others."""
        current, removed = self.snapshot(), set(old)
        self._follow(
            current, [*(s for s in current.segments if s not in removed), *new], notes
        )

    def replace(self, df: DataFrame, **partition_spec: object) -> None:
        """Atomically overwrite the table with ``df``."""
        self.commit(self.stage(df, **partition_spec))

    def discard_superseded(self) -> None:
        """Delete segments written by this instance that are not in the current snapshot.

        Directories written by earlier runs are never deleted; `unused_paths` lists them.
        """
        for segment in self._written - set(self.segments()):
            self.folder.remove(segment.path)
            self._written.discard(segment)

    def unused_paths(self) -> list[str]:
        """List expired, superseded and orphaned directories for the storage cleanup job."""
        active_paths = {segment.path for segment in self.segments()}
        unused, pending_dirs = [], ["data"]
        while pending_dirs:
            parent = pending_dirs.pop()
            for name in self.folder.subfolders(parent):
                child = f"{parent}/{name}"
                if any(path.startswith(f"{child}/") for path in active_paths):
                    pending_dirs.append(child)
                elif child not in active_paths:
                    unused.append(self.folder.path(child))
        return sorted(unused)

    def _follow(
        self, current: Snapshot, segments: Iterable[Segment], notes: Mapping
    ) -> None:
        """Commit the version after ``current``; fail if another writer already committed it."""
        snapshot = Snapshot(
            current.version + 1, tuple(segments), {**current.notes, **notes}
        )
        manifest = {
            "segments": [s.path for s in snapshot.segments],
            "notes": snapshot.notes,
        }
        self.folder.publish_text(
            _get_commit_path(snapshot.version), json.dumps(manifest, indent=1)
        )
        self._known = snapshot

    def _load_newest(self) -> Snapshot:
        commit_files = [
            name for name in self.folder.names(COMMITS_DIR) if name.endswith(".json")
        ]
        if not commit_files:
            return Snapshot()
        version = int(commit_files[-1].removesuffix(".json"))
        manifest = json.loads(self.folder.read_text(_get_commit_path(version)))
        return Snapshot(
            version, tuple(map(Segment, manifest["segments"])), manifest["notes"]
        )


def _get_commit_path(version: int) -> str:
    return f"{COMMITS_DIR}/{version:010d}.json"
