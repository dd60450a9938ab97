"""Storage for intermediate results that tolerates executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from grainhouse.sources.files import HadoopPath, ManagedFolder

_scoped_folders: ContextVar[list[ManagedFolder]] = ContextVar("made_in_block")


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """A new folder under `spark.checkpoint.dir` that lasts as long as the application or `scratch_block`."""
    folder = HadoopPath(spark, _get_scratch_root(spark)).new_folder(
        f"{prefix}-{uuid4().hex}"
    )
    folder.discard_on_exit()
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_block() -> Iterator[None]:
    """On exit, delete the scratch directories this thread created in the block. Write final results elsewhere."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="grainhouse-")


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back to truncate its lineage.

    Unlike a checkpoint, the written table gives the optimizer accurate size statistics and
    supports column pruning.
    """
    return _write_and_read_back(df, create_scratch_folder(df.sparkSession, "rows"))


class IterationState:
    """Materialized state for an iterative algorithm. Only the latest version is retained."""

    def __init__(self) -> None:
        self._folders: list[ManagedFolder] = []

    def extend(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as an additional part of the state."""
        self._folders.append(create_scratch_folder(df.sparkSession, "state"))
        return _write_and_read_back(df, self._folders[-1])

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize `df`, which may be derived from the current state, then delete all earlier state."""
        materialized_df = self.extend(df)
        while len(self._folders) > 1:
            self._folders.pop(0).discard()
        return materialized_df


def _write_and_read_back(df: DataFrame, folder: ManagedFolder) -> DataFrame:
    df.write.mode("append").parquet(str(folder))
    return df.sparkSession.read.schema(df.schema).parquet(str(folder))


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Cache `frames` for the duration of the block. Lost partitions are recomputed."""
    newly_cached = [
        df.persist() for df in frames if df.storageLevel == StorageLevel.NONE
    ]
    try:
        yield
    finally:
        for df in reversed(newly_cached):
            df.unpersist()
