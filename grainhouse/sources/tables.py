"""Warehouse tables: plain partitioned Parquet with validated, idempotent writes.

Every row is cast to the declared types and validated against the key and domain constraints before it
reaches Spark's writer. A single invalid row fails the entire write, and nothing is committed.

Writes that replace existing rows are staged first: validated rows are written to `_staging` in their
final layout, followed by a manifest of what they replace. Only then is the target truncated and the
staged files renamed into place. A failure before the manifest is written leaves the table unchanged.
After that point, the next writer completes the commit. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from grainhouse.operators.constraints import (
    ConstraintViolation,
    enforce,
    refusing_violations,
)
from grainhouse.operators.joins import (
    find_conflicting_rows,
    null_safe_semi_join,
    null_safe_anti_join,
)
from grainhouse.operators.sizing import broadcast_if_small
from grainhouse.sources.files import LoadJournal, HadoopPath
from grainhouse.sources.scratch import cached, create_scratch_folder
from grainhouse.sources.specs import PartitionValue, TableSpec, to_ddl, create_empty_df


class IncompleteWriteError(RuntimeError):
    """Raised when a table is read while a staged write to it is incomplete."""


class MissingSnapshot(RuntimeError):
    """Raised when the snapshot that an incremental load builds on is missing."""


class Warehouse:
    """A directory of tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = HadoopPath(spark, path)

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> Warehouse:
        """Open the warehouse at `path`, or create a temporary one if `path` is None."""
        return cls.temporary(spark) if path is None else cls(spark, path)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage for the lifetime of the application."""
        return cls(spark, str(create_scratch_folder(spark, "warehouse")))

    def table(self, spec: TableSpec) -> Table:
        """Open a table for writing, first recovering any interrupted writes."""
        table = Table(self.root, spec)
        table.recover()
        return table

    def for_reading(self, spec: TableSpec) -> Table:
        """Open a table without writing anything."""
        return Table(self.root, spec)

    def read(
        self, spec: TableSpec, partitions: Iterable[PartitionValue] | None = None
    ) -> DataFrame:
        """Read a table, or some of its partitions, without writing anything."""
        return self.for_reading(spec).read(partitions)

    def journal(self, run_name: str) -> LoadJournal:
        """Return the journal of completed loads for `run_name`."""
        return LoadJournal(self.root / "_runs" / run_name)


@dataclass(frozen=True)
class _OverwriteTarget:
    """The scope of an overwrite: the whole table, the partitions in `folders`, or else those present in the data."""

    whole_table: bool = False
    folders: Sequence[str] | None = None
    load_id: str | None = None


class Table:
    """A warehouse table. A table that has never been written reads as empty.

    A write with a `load_id` is applied exactly once, no matter how often it is retried.
    """

    def __init__(self, root: HadoopPath, spec: TableSpec):
        self.spark = root.spark
        self.spec = spec
        self.folder = root / spec.name
        self._staging = root / "_staging" / spec.name
        self._loads = LoadJournal(root / "_loads" / spec.name)

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the table. If `partitions` is given, only those partition directories are listed and read."""
        paths = self._stored(
            None if partitions is None else self._folder_names(partitions)
        )
        if not paths:
            return create_empty_df(self.spark, self.spec.columns)
        reader = self.spark.read.schema(to_ddl(self.spec.columns)).option(
            "basePath", str(self.folder)
        )
        return reader.parquet(*map(str, paths)).select(*self.spec.columns)

    def snapshot(self, partition: PartitionValue) -> DataFrame:
        """Read a single partition, such as a daily or yearly snapshot."""
        return self.read([partition])

    def preceding_snapshot(self, period: PartitionValue) -> DataFrame:
        """Return the snapshot for `period` as the base for the next incremental load.

        A table's initial load starts from an empty snapshot, which is written like any other. After that,
        a missing snapshot raises MissingSnapshot, since an empty base would drop all history.
        """
        if not self.has(period):
            if self.latest() is not None:
                raise MissingSnapshot(
                    f"{self.spec.name} has no snapshot for {period}; load or seed it first"
                )
            self.overwrite_partitions(
                create_empty_df(self.spark, self.spec.columns), [period]
            )
        return self.snapshot(period)

    def lookup(self, **filters: object) -> DataFrame:
        """Return all rows matching the given column values, using predicate pushdown."""
        df = self.read()
        for column, value in filters.items():
            df = df.filter(col(column) == lit(value).cast(self.spec.columns[column]))
        return df

    def periods(self) -> list[PartitionValue]:
        """Return the sorted, non-null partition values that have a directory."""
        return sorted(
            set(map(self.spec.partition_of, self._partition_folders(self.folder)))
            - {None}
        )

    def has(self, partition: PartitionValue) -> bool:
        """Return whether a partition has been loaded, even if it is empty."""
        return (self.folder / self.spec.folder_name(partition)).holds("*.parquet")

    def latest(self) -> PartitionValue:
        """Return the latest loaded partition, or None if there is none. Uses only directory listings."""
        return next(filter(self.has, reversed(self.periods())), None)

    def touched_by(self, batch_df: DataFrame) -> list[PartitionValue] | None:
        """Return the partitions that may contain the batch's keys, or None if the key lacks the partition column."""
        return (
            self._partitions_in(batch_df)
            if self.spec.partition_by in self.spec.key
            else None
        )

    def applied_loads(self) -> list[str]:
        """Return all committed load IDs, sorted."""
        self.recover()
        return self._loads.entries()

    def has_applied(self, load_id: str | None) -> bool:
        """Return whether the write with this `load_id` has been committed."""
        self.recover()
        return load_id is not None and load_id in self._loads

    def overwrite(self, df: DataFrame, load_id: str | None = None) -> None:
        """Overwrite the whole table with `df`, which may be derived from the table itself."""
        self._replace(
            self._checked(df), _OverwriteTarget(whole_table=True, load_id=load_id)
        )

    def overwrite_partitions(
        self,
        df: DataFrame,
        partitions: Collection[PartitionValue] | None = None,
        keys_stay_inside: bool = False,
    ) -> None:
        """Overwrite selected partitions with `df`, leaving the files of all other partitions untouched.

        By default, the partitions present in `df` are overwritten. If `partitions` is given, listed
        partitions that receive no rows are truncated, and any row outside the list fails the write.

        If the partition column is not part of the key, the other partitions are scanned and the write fails
        if they share a key with `df`. Set `keys_stay_inside` to skip this check when no overlap is possible.
        """
        folders = None if partitions is None else self._folder_names(partitions)
        check_conflicts = (
            bool(self.spec.key)
            and self.spec.partition_by not in self.spec.key
            and not keys_stay_inside
        )
        self._replace(
            self._checked(df, folders),
            _OverwriteTarget(folders=folders),
            check_conflicts,
        )

    def upsert(self, df: DataFrame, only_new: Collection[PartitionValue] = ()) -> None:
        """Upsert `df` by key: insert new rows, replace matching rows, and keep the rest.

        `only_new` lists partitions where the caller guarantees all incoming keys are new, avoiding a rewrite.
        """
        self.recover()
        batch, key = self._checked(df), self.spec.key
        if not self.folder.exists() or self.spec.partition_by not in key:
            self._replace(
                null_safe_anti_join(self.read(), batch, key).union(batch),
                _OverwriteTarget(whole_table=True),
            )
            return
        with refusing_violations(self.spec.name), cached(batch):
            affected_partitions = set(self._partitions_in(batch)).difference(only_new)
            merged_df = null_safe_anti_join(
                self.read(affected_partitions), batch, key
            ).union(batch)
            self._stage_and_publish(
                merged_df,
                _OverwriteTarget(folders=self._folder_names(affected_partitions)),
            )

    def delete(self, deletes_df: DataFrame) -> dict[PartitionValue, int]:
        """Delete rows from a partitioned table that match `deletes_df` on every column of `deletes_df`.

        Nulls never match. Rewrites only the affected partitions and returns the deleted row count for each.
        Remaining rows were validated when first written, so they are copied without a shuffle, or with
        one if `deletes_df` is too large to broadcast.
        """
        self.recover()
        columns = deletes_df.columns
        deletes_df = deletes_df.select(
            *(col(column).cast(self.spec.columns[column]) for column in columns)
        )
        deletes_df = broadcast_if_small(deletes_df)
        deleted_counts = dict(
            self.read()
            .join(deletes_df, columns, "left_semi")
            .groupBy(self.spec.partition_by)
            .count()
            .collect()
        )
        if deleted_counts:
            remaining_df = self.spec.conform(
                self.read(deleted_counts).join(deletes_df, columns, "left_anti")
            )
            self._stage_and_publish(
                remaining_df,
                _OverwriteTarget(folders=self._folder_names(deleted_counts)),
                regroup=False,
            )
        return deleted_counts

    def append(self, df: DataFrame, quarantine: Table | None = None) -> None:
        """Append rows with new keys as new files. Existing rows are never rewritten.

        A row whose key already exists goes to `quarantine`, unless it is identical to the existing row.
        Replaying a batch is therefore idempotent for both tables.
        """
        self.recover()
        batch, key = self._checked(df), self.spec.key
        if not self.folder.exists():
            self._add(batch)
            return
        with refusing_violations(self.spec.name), cached(batch):
            affected_partitions = self.touched_by(batch)
            existing_dirs = self._partition_folders(self.folder)
            candidates_df = (
                batch
                if affected_partitions is None
                else batch.filter(self.spec.lies_in(existing_dirs))
            )
            # Filter the existing rows first so Spark can broadcast a small batch and avoid a shuffle.
            matched_df = null_safe_semi_join(
                self.read(affected_partitions), candidates_df, key
            )
            if quarantine is not None:
                quarantine.append(
                    find_conflicting_rows(batch, matched_df, key).withColumn(
                        "reason", lit("duplicate_key")
                    )
                )
            # For a large batch, only the keys are shuffled again, provided few of them already exist.
            existing_keys_df = matched_df.select(*key)
            with cached(existing_keys_df):
                self._add(
                    null_safe_anti_join(
                        batch, broadcast_if_small(existing_keys_df), key
                    )
                )

    def append_new(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append `df` atomically without reading existing rows. The caller must ensure that all its keys are new."""
        self._stage_and_publish(
            self._checked(df), _OverwriteTarget(folders=[], load_id=load_id)
        )

    def recover(self) -> None:
        """Finish committing writes that were fully staged and then interrupted."""
        for staging_dir in self._interrupted_writes():
            self._publish(staging_dir)

    def leftovers(self) -> list[HadoopPath]:
        """List orphaned directories left by aborted writes. They are never read and are safe to delete."""
        staging_dirs = [self._staging / name for name in self._staging.names()]
        temp_dirs = [
            self.folder / name
            for name in self.folder.names()
            if name.startswith(("_temporary", ".spark-"))
        ]
        return [
            staging_dir
            for staging_dir in staging_dirs
            if not staging_dir.holds("_{READY,PUBLISHED}")
        ] + temp_dirs

    def _add(self, validated_df: DataFrame) -> None:
        with refusing_violations(self.spec.name):
            self._writer(validated_df).mode("append").parquet(str(self.folder))

    def _replace(
        self,
        validated_df: DataFrame,
        target: _OverwriteTarget,
        check_conflicts: bool = False,
    ) -> None:
        self.recover()
        if target.load_id is None and not self._stored(
            None if check_conflicts else target.folders
        ):
            with refusing_violations(self.spec.name):
                self._write(validated_df, target)
        else:
            self._stage_and_publish(validated_df, target, check_conflicts)

    def _stage_and_publish(
        self,
        validated_df: DataFrame,
        target: _OverwriteTarget,
        check_conflicts: bool = False,
        regroup: bool = True,
    ) -> None:
        if self.has_applied(target.load_id):
            return
        staging_dir = self._staging.new_folder(uuid4().hex)
        try:
            with refusing_violations(self.spec.name):
                self._writer(validated_df, regroup).parquet(str(staging_dir / "rows"))
            if target.folders is None and not target.whole_table:
                target = replace(
                    target, folders=self._partition_folders(staging_dir / "rows")
                )
            if check_conflicts:
                self._refuse_kept_keys(staging_dir / "rows", target.folders)
        except Exception:
            staging_dir.discard()
            raise
        (staging_dir / "_DRAFT").write_text(json.dumps(asdict(target)))
        (staging_dir / "_DRAFT").move_to(staging_dir / "_READY")
        self._publish(staging_dir)
        staging_dir.discard()

    def _refuse_kept_keys(
        self, staged_path: HadoopPath, target_dirs: Sequence[str]
    ) -> None:
        retained_df = self.read(
            map(
                self.spec.partition_of,
                set(self._partition_folders(self.folder)).difference(target_dirs),
            )
        )
        staged_df = self.spark.read.schema(to_ddl(self.spec.columns)).parquet(
            str(staged_path)
        )
        conflict = (
            null_safe_semi_join(retained_df, staged_df, self.spec.key)
            .select(to_json(struct(*self.spec.key)))
            .first()
        )
        if conflict:
            raise ConstraintViolation(
                f"{self.spec.name}: repeated key at {conflict[0]}"
            )

    def _publish(self, staging_dir: HadoopPath) -> None:
        target = _OverwriteTarget(**json.loads((staging_dir / "_READY").read_text()))
        if not (staging_dir / "_EMPTIED").exists():
            self._empty(
                target, filled=set(self._partition_folders(staging_dir / "rows"))
            )
            (staging_dir / "_EMPTIED").write_text()
        (staging_dir / "rows").move_content_to(self.folder)
        self.spark.catalog.refreshByPath(str(self.folder))
        if target.load_id is not None:
            self._loads.record(target.load_id)
        (staging_dir / "_READY").move_to(staging_dir / "_PUBLISHED")

    def _empty(self, target: _OverwriteTarget, filled: set[str]) -> None:
        """Truncate `target`. Target partitions not in `filled` get an empty file so they still count as loaded."""
        empty_df = create_empty_df(self.spark, self.spec.columns)
        target_dirs = set(target.folders or ())
        existing_dirs = set(self._partition_folders(self.folder))
        if target.whole_table or (
            len(existing_dirs) > 1 and existing_dirs <= target_dirs
        ):
            self._write(empty_df, _OverwriteTarget(whole_table=True))
            existing_dirs.clear()
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    lambda name: self._write(
                        empty_df, _OverwriteTarget(folders=[name])
                    ),
                    target_dirs - (filled - existing_dirs),
                )
            )

    def _write(self, df: DataFrame, target: _OverwriteTarget) -> None:
        if target.folders is not None and len(target.folders) == 1:
            writer = _create_atomic_writer(df.drop(self.spec.partition_by))
            writer.mode("overwrite").parquet(str(self.folder / target.folders[0]))
        else:
            writer = self._writer(df).option(
                "partitionOverwriteMode", "static" if target.whole_table else "dynamic"
            )
            writer.mode("overwrite").parquet(str(self.folder))

    def _writer(self, df: DataFrame, regroup: bool = True) -> DataFrameWriter:
        partition_col = self.spec.partition_by
        if partition_col is None:
            return _create_atomic_writer(df)
        output_df = (
            df.hint("rebalance", partition_col) if regroup and self.spec.regroup else df
        )
        return _create_atomic_writer(output_df).partitionBy(partition_col)

    def _checked(
        self, df: DataFrame, folders: Sequence[str] | None = None
    ) -> DataFrame:
        spec = self.spec
        rules = (
            {}
            if folders is None
            else {"row outside the partitions being replaced": spec.lies_in(folders)}
        )
        return enforce(
            spec.conform(df), spec.key, spec.domains, spec.nullable_key, rules
        )

    def _partitions_in(self, df: DataFrame) -> list[PartitionValue]:
        return [
            row[0] for row in df.select(self.spec.partition_by).distinct().collect()
        ]

    def _partition_folders(self, folder: HadoopPath) -> list[str]:
        return [
            name
            for name in folder.names()
            if name.startswith(f"{self.spec.partition_by}=")
        ]

    def _folder_names(self, partitions: Iterable[PartitionValue]) -> list[str]:
        return sorted(set(map(self.spec.folder_name, partitions)))

    def _stored(self, folder_names: Sequence[str] | None) -> list[HadoopPath]:
        """Return the given partition directories that exist. If `folder_names` is None, check the table root."""
        if self._interrupted_writes():
            raise IncompleteWriteError(
                f"{self.spec.name} is half written; open it for loading to complete the write"
            )
        paths = (
            [self.folder]
            if folder_names is None
            else [self.folder / name for name in folder_names]
        )
        return [path for path in paths if path.exists()]

    def _interrupted_writes(self) -> list[HadoopPath]:
        staging_dirs = [self._staging / name for name in self._staging.names()]
        return [
            staging_dir
            for staging_dir in staging_dirs
            if (staging_dir / "_READY").exists()
        ]


def _create_atomic_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that commits only its own files, and only after every task has succeeded.

    Without a unique attempt ID, a job would also commit the output of a killed job's completed tasks.
    Snapshot data is highly repetitive, so zstd compresses it far better than Spark's default codec.
    """
    options = {
        "compression": "zstd",
        "mapreduce.fileoutputcommitter.algorithm.version": 1,
        "mapreduce.job.application.attempt.id": uuid4().int % 2**31,
    }
    return df.write.options(**options)
