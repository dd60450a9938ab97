"""Run a streaming job on an input directory, or replay a stored source through it."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    to_date,
    unix_date,
    width_bucket,
)
from pyspark.sql.streaming import StreamingQuery

from grainhouse.sources.files import HadoopPath
from grainhouse.sources.raw import SCHEMAS, Sources
from grainhouse.sources.scratch import cached
from grainhouse.sources.specs import TableSpec, to_ddl, create_empty_df
from grainhouse.sources.tables import Warehouse
from grainhouse.streaming.ledger import MergeOnReadTable

# Arrival time column for each source that has one.
_ARRIVAL_COLUMNS = {"web_events": "received_at", "actor_films": "listed_on"}

# Raise maxFileAge: by default Spark skips files more than a week older than the newest one it has seen.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


class LostCheckpoint(RuntimeError):
    """Raised when a job's output table contains batches written under a different checkpoint."""


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and the context a job needs to process it.

    After a restart, Spark redelivers the last batch with the same `rows` and `load_id`. Writes that
    are not inherently idempotent pass the ID to the table, which then applies them exactly once.
    """

    rows: DataFrame
    number: int
    sources: Sources
    warehouse: Warehouse

    @property
    def load_id(self) -> str:
        """The idempotency key that a table records for this batch."""
        return f"batch-{self.number}"


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that reads `columns` from `source` and calls `apply` on each micro-batch to update `output`.

    `track` is an optional stateful transformation. If set, each batch contains the rows that it updated.
    """

    source: str
    columns: Sequence[str]
    apply: Callable[[MicroBatch], None]
    output: TableSpec | MergeOnReadTable
    track: Callable[[DataFrame], DataFrame] | None = None

    @property
    def name(self) -> str:
        """The job name, taken from its output table."""
        return self.output.name

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the output table as of the last processed batch."""
        return (
            self.output.read(warehouse)
            if isinstance(self.output, MergeOnReadTable)
            else warehouse.read(self.output)
        )

    def start(
        self,
        input_dir: str,
        sources: Sources,
        warehouse: Warehouse,
        every: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Process the Parquet files under `input_dir`, resuming from the job's checkpoint in this warehouse.

        The query stops once it has caught up, unless `every` sets a trigger interval such as "5 minutes".
        `sources` supplies the static tables, and `max_files` limits the number of files per batch. Raises
        LostCheckpoint rather than reprocessing into a table written under an earlier checkpoint.
        """
        columns = {column: SCHEMAS[self.source][column] for column in self.columns}
        checkpoint = warehouse.root / "_streams" / self.name
        stream_journal = warehouse.journal(f"stream-{self.name}")
        if set(stream_journal.entries()) - {_read_stream_id(checkpoint)}:
            raise LostCheckpoint(
                f"{self.name} was filled under another checkpoint; restore it or use a new warehouse"
            )

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_journal.record(_read_stream_id(checkpoint))
            # The batch belongs to the stream's own SparkSession; the union rebinds it to the warehouse's session.
            batch = MicroBatch(
                create_empty_df(warehouse.spark, dict(batch_df.dtypes)).union(batch_df),
                batch_id,
                sources,
                warehouse,
            )
            if self.track is None:
                self.apply(batch)
                return
            # State is only committed if the whole batch is computed, so materialize it even if already applied.
            with cached(batch.rows):
                batch.rows.count()
                self.apply(batch)

        reader = warehouse.spark.readStream.schema(to_ddl(columns)).options(
            **_FILE_SOURCE_OPTIONS
        )
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        stream = (
            self.track(reader.parquet(input_dir))
            if self.track
            else reader.parquet(input_dir)
        )
        writer = stream.writeStream.outputMode("update").option(
            "checkpointLocation", str(checkpoint)
        )
        writer = writer.foreachBatch(apply_batch)
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def replay(
        self, sources: Sources, warehouse: Warehouse, num_chunks: int = 3
    ) -> None:
        """Backfill a new job by splitting the stored source into `num_chunks` and running the job once per chunk.

        The chunks are persisted in the warehouse, so an interrupted replay resumes and a completed one is
        not repeated. Afterwards the job can be started on its live input directory.
        """
        replay_dir = warehouse.root / "_replays" / self.name
        staging_dir = replay_dir / "waiting"
        input_dir = replay_dir / "inbox"
        if not (replay_dir / "_SPLIT").exists():
            source_df = sources.read(self.source)
            chunked_df = source_df.select(
                *self.columns, self._delivery(source_df, num_chunks).alias("delivery")
            )
            # Scan once per chunk, because a partitioned write would sort the whole source on disk.
            for chunk_id in range(num_chunks):
                chunk_df = chunked_df.filter(col("delivery") == chunk_id).drop(
                    "delivery"
                )
                chunk_df.write.parquet(
                    str(staging_dir / f"delivery={chunk_id}"),
                    mode="overwrite",
                    compression="zstd",
                )
            (replay_dir / "_SPLIT").write_text()
        if input_dir.exists():
            self.start(str(input_dir), sources, warehouse).awaitTermination()
        for chunk_id in range(num_chunks):
            chunk_dir = staging_dir / f"delivery={chunk_id}"
            if (
                chunk_dir.exists()
                and not warehouse.spark.read.parquet(str(chunk_dir)).isEmpty()
            ):
                chunk_dir.move_to(input_dir / str(chunk_id))
                self.start(str(input_dir), sources, warehouse).awaitTermination()

    def _delivery(self, df: DataFrame, num_chunks: int) -> Column:
        """Assign chunk IDs by equal-width arrival date buckets, falling back to a row index hash that spreads duplicates."""
        if self.source not in _ARRIVAL_COLUMNS:
            return pmod(F.hash("_metadata.row_index"), lit(num_chunks))
        arrival_day = unix_date(to_date(_ARRIVAL_COLUMNS[self.source]))
        min_day, max_day = df.agg(F.min(arrival_day), F.max(arrival_day)).first()
        return coalesce(
            width_bucket(arrival_day, lit(min_day), lit(max_day) + 1, num_chunks) - 1,
            lit(0),
        )


def _read_stream_id(checkpoint: HadoopPath) -> str | None:
    """Return the streaming query ID from the checkpoint metadata, or None if the metadata does not exist."""
    metadata = checkpoint / "metadata"
    return json.loads(metadata.read_text())["id"] if metadata.exists() else None
