"""Helpers for building small test inputs. All names, IDs and malformed values are synthetic."""

import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grainhouse.sources.raw import BOX_SCORE_STATS, SCHEMAS

_ARROW_TYPES = {
    "decimal(20,0)": pa.decimal128(20, 0),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "date": pa.date32(),
}


def january(day: int) -> date:
    return date(2023, 1, day)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_source(path: Path, name: str, rows: Iterable[dict]) -> None:
    """Write the rows of one source to a Parquet file, filling missing columns with nulls."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[name].items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_sources(source_dir: Path, **rows_by_source: Iterable[dict]) -> str:
    """Write one Parquet file per source to `source_dir`; omitted sources are written as empty tables."""
    for name in SCHEMAS:
        write_source(source_dir / f"{name}.parquet", name, rows_by_source.get(name, ()))
    return str(source_dir)


def read_source(source_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(Path(source_dir, f"{name}.parquet")).to_pylist()


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all sources, using low-cardinality values to force many kinds of key collision."""
    rng = random.Random(seed)

    def generate_rows(
        count: int, non_null_columns: Sequence[str] = (), **choices: Sequence
    ) -> list[dict]:
        rows = [
            {
                column: (
                    None
                    if column not in non_null_columns and rng.random() < 0.08
                    else rng.choice(values)
                )
                for column, values in choices.items()
            }
            for _ in range(count)
        ]
        rows += [dict(row) for row in rng.sample(rows, count // 8)]
        rng.shuffle(rows)
        return rows

    ids = [
        Decimal(number)
        for number in (0, 7, 10, 2**63, 2**64 - 2, 2**64 - 1, 10**20 - 1)
    ]
    hosts = [
        "",
        "a.example",
        "A.example",
        "a.example ",
        "～.example",
        "\U0001f30d.example",
    ]
    days = [
        date(2022, 12, 31),
        *map(january, (1, 2, 3, 5, 7, 24, 25, 30, 31)),
        date(2023, 2, 1),
        date(2023, 2, 3),
    ]
    microsecond = timedelta(microseconds=1)
    time_offsets = [
        timedelta(0),
        timedelta(minutes=30),
        timedelta(hours=1) + microsecond,
        timedelta(days=1) - microsecond,
    ]
    timestamps = [
        datetime(day.year, day.month, day.day) + offset
        for day in days
        for offset in time_offsets
    ]
    events = generate_rows(
        330,
        user_id=ids,
        device_id=ids[:4],
        host=hosts,
        event_time=timestamps,
        url=["/", "/a"],
    )
    events += generate_rows(
        40,
        user_id=[Decimal(n) for n in range(100, 125)],
        device_id=ids,
        host=["rare"],
        event_time=timestamps,
    )
    delays = [
        timedelta(0),
        timedelta(0),
        timedelta(seconds=1),
        timedelta(days=-1),
        timedelta(days=9),
    ]
    for event in events:
        event["received_at"] = (event["event_time"] or timestamps[0]) + rng.choice(
            delays
        )
    events.append(
        {"event_time": datetime(2023, 2, 5), "received_at": datetime(2023, 1, 1)}
    )

    raw_ids = [
        "7",
        " 7 ",
        "",
        " ",
        "-7",
        "+7",
        "7.0",
        "7e2",
        "\t7",
        "7\n",
        "٧",
        "9" * 20,
        "0" * 21,
        "none",
    ]
    raw_timestamps = [
        "2023-01-05 17:03:09",
        " 2023-01-05T17:03:09.25 ",
        "2024-02-29 23:59:59.999999",
        "2023-03-26 02:30:00",
        "2023-02-29 10:00:00",
        "2023-01-05 24:00:00",
        "2023-01-05 17:03:60",
        "2023-01-05 17:03:09.",
        "2023-01-05 17:03:09.1234567",
        "2023-01-05 17:03:09Z",
        "2023-01-05 17:03:09\n",
        "2023-1-5 17:03:09",
        "2023-01-05",
        "",
    ]
    mostly_valid_ids = raw_ids[:2] * 9 + raw_ids
    export_rows = generate_rows(
        160,
        user_id=mostly_valid_ids,
        device_id=mostly_valid_ids,
        host=hosts,
        event_time=raw_timestamps,
    )

    names = ["Ann", "ann", "Ann ", 'Bo "Q" \\', "～", "\U0001f3ac"]
    team_ids = [1, 2, 3, 10**10]
    return {
        "web_events": events,
        "devices": generate_rows(
            14,
            device_id=ids[:3] + ids[5:],
            browser_type=["", "Fox", "fox", "Fox "],
            browser_version_major=[1, 2],
        ),
        "event_export": [
            {**row, "line_id": line_id} for line_id, row in enumerate(export_rows)
        ],
        "actor_films": generate_rows(
            150,
            non_null_columns=["listed_on"],
            actor=names,
            actorid=[*names, *(f"a{number}" for number in range(24))],
            film=names,
            year=[1974, 1975, 2017, 2019, 2019, 2020, 2020, 2021, 2021, 2022],
            votes=[-3, 0, 10, 10, 2**31 - 1],
            rating=[None, 5.9, 6.0, 6.1, 7.0, 7.9, 8.0, 8.1, 10.0],
            filmid=[f"f{number}" for number in range(45)],
            listed_on=[
                date(1980, 1, 1),
                date(2000, 6, 1),
                date(2020, 12, 31),
                date(2021, 1, 1),
            ],
        ),
        "teams": generate_rows(
            10,
            team_id=team_ids[:3],
            abbreviation=names,
            nickname=names,
            city=names,
            arena=names,
            yearfounded=[1946],
        ),
        "games": generate_rows(
            36,
            game_id=range(24),
            game_date_est=[date(2021, 11, day) for day in range(1, 13)],
            season=[2020, 2021, 2022],
            home_team_id=team_ids,
            visitor_team_id=team_ids,
            pts_home=[10, 19, 20],
            pts_away=[9, 10, 30],
            home_team_wins=[0, 1, 1, -1],
        ),
        "game_details": generate_rows(
            260,
            game_id=range(26),
            team_id=team_ids,
            player_id=[9, 9, 9, 10, 10, 100, 10**10, *range(20, 44)],
            team_abbreviation=["T"],
            player_name=names[:1] * 6 + names,
            start_position=["F", "C", "G", "g", "", "F "],
            comment=[None] * 8 + ["DNP - rest", "out, DND", "NWT/DNP", "dnp", "DNd"],
            min=[
                "12:30",
                "0:07",
                "12",
                "7:75",
                "12.0:30",
                "-3:10",
                "8:15:00",
                "12:",
                ":30",
                " 12",
                "12\n",
                "n/a",
                "",
            ],
            **dict.fromkeys(BOX_SCORE_STATS, [0, 9, 10, 10, 21]),
        ),
    }
