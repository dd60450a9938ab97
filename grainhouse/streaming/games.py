"""Streaming job for box score rows."""

from pyspark.sql.functions import isnull, lit, when

from grainhouse.operators.constraints import any_null
from grainhouse.operators.dedup import dedupe
from grainhouse.operators.joins import lookup_join
from grainhouse.plans.games.loads import read_deduped_games
from grainhouse.plans.games.tables import GAME_DETAILS_KEY
from grainhouse.sources.scratch import cached
from grainhouse.streaming import tables
from grainhouse.streaming.runner import MicroBatch


def append_game_facts(batch: MicroBatch) -> None:
    """Enrich the batch with static game data, quarantine invalid rows, and append the first row seen per key."""
    games_df = read_deduped_games(
        batch.sources, ["game_date_est", "season", "home_team_id"]
    ).withColumn("known", lit(True))
    reject_reason = when(any_null(GAME_DETAILS_KEY), "null_id").when(
        isnull("known"), "unknown_game"
    )
    enriched_df = lookup_join(batch.rows, games_df, "game_id", "left").withColumn(
        "reason", reject_reason
    )
    with cached(enriched_df):
        batch.warehouse.table(tables.GAME_FACTS_REJECTS).append(
            enriched_df.filter("reason IS NOT NULL").distinct()
        )
        facts_df = enriched_df.filter("reason IS NULL").selectExpr(
            *GAME_DETAILS_KEY,
            *(f"{stat} AS m_{stat}" for stat in tables.GAME_STATS),
            "game_date_est AS dim_game_date",
            "season AS dim_season",
            "team_id = home_team_id AS dim_is_playing_at_home",
        )
        batch.warehouse.table(tables.GAME_FACTS).append(
            dedupe(facts_df, GAME_DETAILS_KEY)
        )
