"""Raw source tables and their explicit schemas.

Sources have no key constraints: rows may be duplicated, IDs may be orphaned, and almost any column may
be null. Explicit schemas save jobs a schema inference pass and prevent schema drift.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from grainhouse.functions.dates import in_date_range
from grainhouse.functions.text import ID_TYPE
from grainhouse.sources.files import HadoopPath, fingerprint_files
from grainhouse.sources.specs import TableSpec, to_ddl
from grainhouse.sources.tables import Table

# Counting statistics in a box score row, in stored column order.
BOX_SCORE_STATS = (
    "fgm",
    "fga",
    "fg3m",
    "fg3a",
    "ftm",
    "fta",
    "oreb",
    "dreb",
    "reb",
    "ast",
    "stl",
    "blk",
    "turnovers",
    "pf",
    "pts",
    "plus_minus",
)

SCHEMAS = {
    "web_events": {
        "user_id": ID_TYPE,
        "device_id": ID_TYPE,
        "host": "string",
        "event_time": "timestamp_ntz",
        "url": "string",
        "received_at": "timestamp_ntz",
    },
    "devices": {
        "device_id": ID_TYPE,
        "browser_type": "string",
        "browser_version_major": "int",
        "browser_version_minor": "int",
        "browser_version_patch": "int",
    },
    "event_export": {
        "line_id": "bigint",
        "user_id": "string",
        "device_id": "string",
        "host": "string",
        "event_time": "string",
    },
    "actor_films": {
        "actor": "string",
        "actorid": "string",
        "film": "string",
        "year": "int",
        "votes": "int",
        "rating": "float",
        "filmid": "string",
        "listed_on": "date",
    },
    "teams": {
        "team_id": "bigint",
        "abbreviation": "string",
        "nickname": "string",
        "city": "string",
        "arena": "string",
        "yearfounded": "int",
    },
    "games": {
        "game_id": "bigint",
        "game_date_est": "date",
        "season": "int",
        "home_team_id": "bigint",
        "visitor_team_id": "bigint",
        "pts_home": "int",
        "pts_away": "int",
        "home_team_wins": "int",
    },
    "game_details": {
        "game_id": "bigint",
        "team_id": "bigint",
        "player_id": "bigint",
        "team_abbreviation": "string",
        "player_name": "string",
        "start_position": "string",
        "comment": "string",
        "min": "string",
        **dict.fromkeys(BOX_SCORE_STATS, "int"),
    },
}

# All raw events, partitioned by the date of `event_time` and tagged with their ingestion batch number.
EVENT_LOG = TableSpec(
    "event_log",
    {**SCHEMAS["web_events"], "date": "date", "batch_no": "int"},
    key=(),
    partition_by="date",
    regroup=True,
)


@dataclass(frozen=True)
class Sources:
    """The input sources that jobs read from.

    Attributes:
        spark: The Spark session.
        folder: Directory containing each source as a Parquet file or directory named `NAME.parquet`, in any layout.
        event_log: Optional ingested `EVENT_LOG` table to read web events from instead.
        given: DataFrames that override sources, keyed by source name.
    """

    spark: SparkSession
    folder: str
    event_log: Table | None = None
    given: Mapping[str, DataFrame] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        """Read an entire source using its declared schema."""
        return self._scan(name).select(*SCHEMAS[name])

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return a copy with the named sources replaced by `overrides`."""
        return replace(self, given={**self.given, **overrides})

    def events(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """Read web events dated `first` through `last`, inclusive. Events with a null timestamp have no date.

        With an `event_log`, only the matching partitions are read. Otherwise this is a full scan,
        because Spark's Parquet reader does not push down filters on `timestamp_ntz` columns.
        """
        if self.event_log is None:
            return self.read("web_events").filter(
                in_date_range("event_time", first, last)
            )
        days = [
            day
            for day in self.event_log.periods()
            if (first or day) <= day <= (last or day)
        ]
        return self.event_log.read(days).select(*SCHEMAS["web_events"])

    def last_event_day(self) -> date | None:
        """Return the latest web event date, or None if no event has a timestamp. Avoids a full `event_log` scan."""
        if self.event_log is None:
            return self.read("web_events").agg(to_date(F.max("event_time"))).first()[0]
        return next(
            (
                day
                for day in reversed(self.event_log.periods())
                if not self.events(day, day).isEmpty()
            ),
            None,
        )

    def version(self) -> str:
        """Return a fingerprint that changes whenever a source file's path, size or modification time changes."""
        source_paths = [
            HadoopPath(self.spark, self.folder) / f"{name}.parquet" for name in SCHEMAS
        ]
        source_paths += [self.event_log.folder] if self.event_log else []
        return fingerprint_files(self.spark, source_paths)

    def _scan(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        if name == "web_events" and self.event_log is not None:
            return self.event_log.read()
        return self.spark.read.schema(to_ddl(SCHEMAS[name])).parquet(
            f"{self.folder}/{name}.parquet"
        )
