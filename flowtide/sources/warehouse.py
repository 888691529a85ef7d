"""Storage layout for a deployment's data stores and control tables."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from flowtide.runtime import new_folder
from flowtide.sources import schemas
from flowtide.sources.folder import Folder
from flowtide.sources.run_tables import PER_ATTEMPT, RunTable
from flowtide.sources.snapshots import COMMITS_DIR, SnapshotTable
from flowtide.sources.stores import TimePartitionedStore


class Warehouse:
    """The tables under one root directory, each created on first write.

    ``days_per_segment`` sets the partition granularity of the flow and attribute stores.
    """

    def __init__(
        self, spark: SparkSession, root: str, days_per_segment: int = 1
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.flows = TimePartitionedStore(
            spark, self.path("datapoint"), schemas.FLOW, days_per_segment
        )
        self.attributes = TimePartitionedStore(
            spark, self.path("target_attribute"), schemas.ATTRIBUTE, days_per_segment
        )
        self.current_attributes = SnapshotTable(
            spark, self.path("current_attribute"), schemas.ATTRIBUTE
        )
        self.reference_combinations = SnapshotTable(
            spark, self.path("reference_combination"), schemas.COMBINATION
        )
        self.tracked_combinations = SnapshotTable(
            spark, self.path("tracked_combination"), schemas.COMBINATION
        )
        self.run_times = RunTable(
            spark, self.path("run_time"), schemas.RUN_TIME, PER_ATTEMPT
        )

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared directory."""
        return cls(spark, new_folder(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the root directory of a table."""
        return f"{self.root}/{name}"

    def unused_paths(self) -> list[str]:
        """List the expired, superseded and orphaned directories of every table under the root."""
        folder = Folder(self.spark, self.root)
        unused = []
        pending_dirs = [""]
        while pending_dirs:
            parent = pending_dirs.pop()
            subdirs = folder.subfolders(parent)
            if COMMITS_DIR in subdirs:
                table = SnapshotTable(self.spark, folder.path(parent), StructType())
                unused += table.unused_paths()
            else:
                pending_dirs += [f"{parent}{name}/" for name in subdirs]
        return sorted(unused)
