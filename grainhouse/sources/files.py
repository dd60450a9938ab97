"""Path and marker file utilities for any file system that Spark supports."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


class HadoopPath:
    """A file or directory accessed through the Hadoop FileSystem API, the same way Spark accesses data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._hadoop_path(str(path))
        self._fs = jvm_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._uri = self._fs.makeQualified(jvm_path).toString()

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> HadoopPath:
        child = copy(self)
        child._uri = f"{self._uri}/{name}"
        return child

    @property
    def _path(self):
        return self._hadoop_path(self._uri)

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches a glob pattern."""
        return len(self._fs.globStatus((self / pattern)._path) or ()) > 0

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        """Write a small text file, creating parent directories as needed."""
        stream = self._fs.create(self._path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move_to(self, target: HadoopPath) -> None:
        """Rename this file or directory to `target`, which must not exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def move_content_to(self, target: HadoopPath) -> None:
        """Move data files and subdirectories into `target`, merging with its contents. Safe to resume."""
        existing_names = set(target.names())
        for name in self.names():
            if name in existing_names and "=" in name:
                (self / name).move_content_to(target / name)
            elif not name.startswith(("_", ".")):
                (self / name).move_to(target / name)

    def size(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes for this path."""
        if not self.exists():
            return 0, 0
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    @contextmanager
    def drafting(self, name: str) -> Iterator[ManagedFolder]:
        """Yield a staging directory that is renamed to the subdirectory `name` on success and deleted on failure."""
        staging_dir = self.new_folder(f"_draft-{uuid4().hex}")
        try:
            yield staging_dir
            staging_dir.move_to(self / name)
        finally:
            staging_dir.discard()

    def new_folder(self, name: str) -> ManagedFolder:
        """Create a subdirectory that must not already exist, so this run can safely delete it."""
        folder = ManagedFolder(self.spark, f"{self}/{name}")
        if folder.exists() or not self._fs.mkdirs(folder._path):
            raise OSError(f"cannot make a new folder at {folder}")
        return folder


class ManagedFolder(HadoopPath):
    """A directory created by this run. This is the only kind of path the library deletes."""

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._path, True)

    def discard_on_exit(self) -> None:
        """Delete the directory when the Spark application exits."""
        self._fs.deleteOnExit(self._path)


class LoadJournal:
    """A durable log of completed loads, stored as one empty marker file per load."""

    def __init__(self, folder: HadoopPath):
        self._folder = folder

    def __contains__(self, load_id: str) -> bool:
        return (self._folder / load_id).exists()

    def record(self, load_id: str) -> None:
        """Mark `load_id` as completed."""
        (self._folder / load_id).write_text()

    def entries(self) -> list[str]:
        """Return the IDs of all completed loads."""
        return self._folder.names()


def fingerprint_files(spark: SparkSession, locations: Sequence[HadoopPath]) -> str:
    """Hash the path, size and modification time of every file at or under `locations`, without reading contents."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(
        [str(location) for location in locations if location.exists()]
    )
    return str(
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )
