"""Specs for the append-only tables written by streaming jobs."""

from grainhouse.plans.games.tables import GAME_DETAILS_KEY
from grainhouse.plans.traffic.summaries import HIT_KEY
from grainhouse.sources.raw import SCHEMAS
from grainhouse.sources.specs import TableSpec

# The key starts with the date, so each key range covers a contiguous period and writes to few partitions.
CLEAN_EVENTS = TableSpec(
    "clean_events",
    {**SCHEMAS["web_events"], "date": "date"},
    key=("date", *HIT_KEY),
    partition_by="date",
    nullable_key=True,
)

GAME_STATS = ("pts", "reb", "ast")
_GAME_DETAILS_KEY_COLUMNS = dict.fromkeys(GAME_DETAILS_KEY, "bigint")

# A game belongs to one season, so the season is in the key only to enable partition pruning on append.
GAME_FACTS = TableSpec(
    "game_facts",
    {
        **_GAME_DETAILS_KEY_COLUMNS,
        "dim_game_date": "date",
        "dim_season": "int",
        "dim_is_playing_at_home": "boolean",
        **{f"m_{stat}": "int" for stat in GAME_STATS},
    },
    key=(*GAME_DETAILS_KEY, "dim_season"),
    partition_by="dim_season",
    nullable_key=True,
)

GAME_FACTS_REJECTS = TableSpec(
    "game_facts_rejects",
    {
        **_GAME_DETAILS_KEY_COLUMNS,
        **dict.fromkeys(GAME_STATS, "int"),
        "reason": "string",
    },
    key=(*GAME_DETAILS_KEY, *GAME_STATS),
    domains={"reason": ("null_id", "unknown_game")},
    nullable_key=True,
)
