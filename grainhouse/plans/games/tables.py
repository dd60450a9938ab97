"""Table specs for the player-game fact table and its quarantine table."""

from grainhouse.sources.raw import BOX_SCORE_STATS, SCHEMAS
from grainhouse.sources.specs import TableSpec

GAME_DETAILS_KEY = ("game_id", "team_id", "player_id")

FCT_GAME_DETAILS = TableSpec(
    "fct_game_details",
    {
        "dim_game_date": "date",
        "dim_season": "int",
        "dim_team_id": "bigint",
        "dim_player_id": "bigint",
        "dim_player_name": "string",
        "dim_start_position": "string",
        "dim_is_playing_at_home": "boolean",
        "dim_did_not_play": "boolean",
        "dim_did_not_dress": "boolean",
        "dim_not_with_team": "boolean",
        "m_minutes": "float",
        **{f"m_{stat}": "int" for stat in BOX_SCORE_STATS},
    },
    key=("dim_player_id", "dim_game_date", "dim_team_id"),
    partition_by="dim_season",
)

FCT_GAME_DETAILS_REJECTS = TableSpec(
    "fct_game_details_rejects",
    {**SCHEMAS["game_details"], "game_date_est": "date", "reason": "string"},
    key=GAME_DETAILS_KEY,
    domains={"reason": ("null_key", "duplicate_key")},
    nullable_key=True,
)
