"""Data quality reports on the raw sources: primary keys, enum values, foreign keys and freshness."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from grainhouse.operators.constraints import (
    ConstraintViolation,
    find_domain_violations,
    find_key_violations,
    find_orphan_keys,
)
from grainhouse.operators.joins import union_all
from grainhouse.plans.games.tables import GAME_DETAILS_KEY
from grainhouse.sources.raw import Sources
from grainhouse.sources.specs import TableSpec
from grainhouse.sources.tables import Warehouse

_log = logging.getLogger(__name__)

# Allowed values for each enum column in the sources.
DOMAINS = {
    ("game_details", "start_position"): ("F", "C", "G"),
    ("games", "home_team_wins"): (0, 1),
}

# Each entry is (foreign key name, child table, key column, parent table).
FOREIGN_KEYS = (
    ("game", "game_details", "game_id", "games"),
    ("team", "game_details", "team_id", "teams"),
    ("device", "web_events", "device_id", "devices"),
)

# SQL expression for the latest period of each incrementally loaded source.
_NEWEST_PERIODS = {
    "actor_films": "max(year)",
    "games": "max(game_date_est)",
    "web_events": "to_date(max(event_time))",
}


def table_scan(
    spark: SparkSession, sf_dir: str, name: str = "game_details"
) -> DataFrame:
    """Read a full source table with its declared schema."""
    return Sources(spark, sf_dir).read(name)


def latest_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest year or day in each source, which is the upper bound for its loads."""
    sources = Sources(spark, sf_dir)
    return union_all(
        sources.read(name).select(
            lit(name).alias("table_name"),
            expr(latest_expr).cast("string").alias("latest_period"),
        )
        for name, latest_expr in _NEWEST_PERIODS.items()
    )


def try_validated_load(
    df: DataFrame, valid_df: DataFrame, warehouse: Warehouse, spec: TableSpec
) -> bool:
    """Seed the table with `valid_df`, the valid subset of `df`, and return whether overwriting it with `df` succeeds.

    On a constraint violation, log it and verify that the rejected write left the table's files unchanged.
    """
    table = warehouse.table(spec)
    table.overwrite(valid_df)
    files_before = set(table.read().inputFiles())
    try:
        table.overwrite(df)
    except ConstraintViolation as exc:
        _log.warning("load refused: %s", exc)
        if set(table.read().inputFiles()) != files_before:
            raise RuntimeError(f"a refused write has changed {spec.name}") from exc
        return False
    return True


def primary_key_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Try to load each source's keys and report all null and duplicate keys that fail validation.

    Actors are checked by name and year to reveal distinct actors who would collide on a name-based key.
    """
    sources = Sources(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    keys_by_table = {
        "games": sources.read("games").select("game_id"),
        "teams": sources.read("teams").select("team_id"),
        "game_details": sources.read("game_details").select(*GAME_DETAILS_KEY),
        "actors": sources.read("actor_films")
        .select("actor", "actorid", "year")
        .distinct()
        .drop("actorid"),
    }
    max_key_columns = max(len(keys.columns) for keys in keys_by_table.values())
    reports = []
    for name, keys in keys_by_table.items():
        spec = TableSpec(f"{name}_keys", dict(keys.dtypes), key=keys.columns)
        is_valid = try_validated_load(keys, keys.dropna().distinct(), warehouse, spec)
        padded_columns = [
            *keys.columns,
            *["NULL"] * (max_key_columns - len(keys.columns)),
        ]
        key_exprs = [
            f"CAST({column} AS string) AS key_{i}"
            for i, column in enumerate(padded_columns, start=1)
        ]
        violations = find_key_violations(
            keys.limit(0) if is_valid else keys, keys.columns
        )
        reports.append(
            violations.selectExpr(
                f"'{name}' AS table_name", *key_exprs, "row_count", "problem"
            )
        )
    return union_all(reports)


def enum_domain_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Try to load each enum column and report all values that fail validation."""
    sources = Sources(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    reports = []
    for (name, column), allowed in DOMAINS.items():
        df = sources.read(name).select(column)
        spec = TableSpec(
            f"{name}_labels",
            dict(df.dtypes),
            [column],
            domains={column: allowed},
            nullable_key=True,
        )
        valid_df = df.filter(df[column].isin(*allowed))
        is_valid = try_validated_load(
            df.distinct(), valid_df.distinct(), warehouse, spec
        )
        violations = find_domain_violations(
            df.limit(0) if is_valid else df, column, allowed
        )
        reports.append(
            violations.selectExpr(
                f"'{name}' AS table_name", f"'{column}' AS column_name", "*"
            )
        )
    return union_all(reports)


def source_orphan_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report orphan foreign keys, which a load would drop or turn into dangling edges."""
    sources = Sources(spark, sf_dir)
    return union_all(
        find_orphan_keys(
            sources.read(child_table), sources.read(parent_table), [column]
        ).selectExpr(
            f"'{fk_name}' AS link",
            f"CAST({column} AS string) AS missing_id",
            "row_count",
        )
        for fk_name, child_table, column, parent_table in FOREIGN_KEYS
    )
