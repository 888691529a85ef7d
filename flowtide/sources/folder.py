"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory whose entries are accessed by relative path."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, rel_path: str) -> str:
        """Return the full path of an entry."""
        return f"{self.root}/{rel_path}"

    def exists(self, rel_path: str) -> bool:
        """Return whether an entry exists."""
        return self._files.exists(self._locate(rel_path))

    def names(self, rel_path: str) -> list[str]:
        """Return the sorted entry names in ``rel_path``, or an empty list if it doesn't exist."""
        return sorted(entry.getPath().getName() for entry in self._entries(rel_path))

    def subfolders(self, rel_path: str) -> list[str]:
        """Return the sorted subdirectory names in ``rel_path``."""
        return sorted(
            e.getPath().getName() for e in self._entries(rel_path) if e.isDirectory()
        )

    def read_text(self, rel_path: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._locate(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, rel_path: str, text: str) -> None:
        """Atomically create a small text file; raise ``FileExistsError`` if it already exists."""
        tmp_path = self._locate(f"{rel_path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(tmp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(rel_path) or not self._files.rename(
            tmp_path, self._locate(rel_path)
        ):
            raise FileExistsError(self.path(rel_path))

    def remove(self, rel_path: str) -> None:
        """Recursively delete a subdirectory created by the caller."""
        self._files.delete(self._locate(rel_path), True)

    def _entries(self, rel_path: str) -> list:
        return (
            list(self._files.listStatus(self._locate(rel_path)))
            if self.exists(rel_path)
            else []
        )

    def _locate(self, rel_path: str):
        return self._hadoop_path(self.path(rel_path))
