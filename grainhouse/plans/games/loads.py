"""Jobs that clean box scores and load the fact table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from grainhouse.functions.text import has_marker, parse_minutes
from grainhouse.operators.constraints import drop_null_rows
from grainhouse.operators.dedup import dedupe
from grainhouse.operators.facts import build_fact_table
from grainhouse.operators.joins import lookup_join
from grainhouse.plans.concurrency import run_concurrently
from grainhouse.plans.games.tables import (
    FCT_GAME_DETAILS,
    FCT_GAME_DETAILS_REJECTS,
    GAME_DETAILS_KEY,
)
from grainhouse.sources.raw import BOX_SCORE_STATS, Sources
from grainhouse.sources.tables import Table, Warehouse

# Codes in the box-score comment column that give the reason for a player's absence.
ABSENCE_MARKERS = {
    "did_not_play": "DNP",
    "did_not_dress": "DND",
    "not_with_team": "NWT",
}


def read_deduped_games(
    sources: Sources, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read one row per non-null game ID, selecting the ID and `columns` (all columns by default)."""
    return dedupe(
        drop_null_rows(sources.read("games"), ["game_id"]), ["game_id"], keep=columns
    )


def read_deduped_game_details(
    sources: Sources, columns: Sequence[str] = ()
) -> DataFrame:
    """Read one row per game, team and player, dropping null keys and selecting the key and `columns`."""
    return dedupe(
        drop_null_rows(sources.read("game_details"), GAME_DETAILS_KEY),
        GAME_DETAILS_KEY,
        keep=columns,
    )


def read_enriched_game_details(
    sources: Sources, detail_cols: Sequence[str], game_cols: Sequence[str]
) -> DataFrame:
    """Join deduplicated game details to games, selecting the given columns and dropping unmatched rows."""
    return lookup_join(
        read_deduped_game_details(sources, detail_cols),
        read_deduped_games(sources, game_cols),
        "game_id",
    )


def load_game_facts(sources: Sources, warehouse: Warehouse) -> Table:
    """Rebuild the fact table, dropping rows with no matching game and quarantining key violations."""
    facts = warehouse.table(FCT_GAME_DETAILS)
    rejects = warehouse.table(FCT_GAME_DETAILS_REJECTS)
    grain = ["player_id", "game_date_est", "team_id"]
    games = read_deduped_games(sources, ["game_date_est", "season", "home_team_id"])
    accepted, rejected = build_fact_table(
        sources.read("game_details"), games, GAME_DETAILS_KEY, ["game_id"], grain
    )
    writes = [
        partial(facts.overwrite, _derive_fact_columns(accepted)),
        partial(rejects.overwrite, rejected),
    ]
    run_concurrently(warehouse.spark, writes)
    return facts


def _derive_fact_columns(details: DataFrame) -> DataFrame:
    dimensions = ("season", "team_id", "player_id", "player_name", "start_position")
    derived_columns = {
        "dim_is_playing_at_home": expr("team_id = home_team_id"),
        **{
            f"dim_{absence}": has_marker("comment", marker)
            for absence, marker in ABSENCE_MARKERS.items()
        },
        "m_minutes": parse_minutes(col("min")),
    }
    column_renames = {
        "game_date_est": "dim_game_date",
        **{column: f"dim_{column}" for column in dimensions},
        **{stat: f"m_{stat}" for stat in BOX_SCORE_STATS},
    }
    return details.withColumns(derived_columns).withColumnsRenamed(column_renames)
