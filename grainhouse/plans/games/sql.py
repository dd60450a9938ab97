"""The game queries in DuckDB SQL, over views named after the sources. The tests compare both."""

from grainhouse.sources.raw import BOX_SCORE_STATS, SCHEMAS


def dedupe_sql(source: str, key: str) -> str:
    """The first row of `source` per `key`, by all its columns."""
    order = ", ".join(f'"{column}" NULLS LAST' for column in SCHEMAS[source])
    return f"SELECT DISTINCT ON ({key}) * FROM {source} ORDER BY {order}"


DEDUPE_GAME_DETAILS = dedupe_sql("game_details", "game_id, team_id, player_id")

DEDUPE_TEAMS = dedupe_sql("teams", "team_id")

UNIQUE_GAMES = (
    f"SELECT * FROM ({dedupe_sql('games', 'game_id')}) WHERE game_id IS NOT NULL"
)

_LINES = f"""lines AS (
    SELECT * FROM ({DEDUPE_GAME_DETAILS}) JOIN ({UNIQUE_GAMES}) USING (game_id)
    WHERE team_id IS NOT NULL AND player_id IS NOT NULL
)"""

FCT_GAME_DETAILS = f"""
WITH {_LINES}
SELECT game_date_est AS dim_game_date, season AS dim_season, team_id AS dim_team_id, player_id AS dim_player_id,
       player_name AS dim_player_name, start_position AS dim_start_position,
       home_team_id = team_id AS dim_is_playing_at_home,
       comment LIKE '%DNP%' IS TRUE AS dim_did_not_play,
       comment LIKE '%DND%' IS TRUE AS dim_did_not_dress,
       comment LIKE '%NWT%' IS TRUE AS dim_not_with_team,
       CASE WHEN regexp_full_match(min, '[0-9]+') THEN min::DOUBLE
            WHEN regexp_full_match(min, '[0-9]+:[0-9]+')
            THEN string_split(min, ':')[1]::DOUBLE + string_split(min, ':')[2]::DOUBLE / 60 END::FLOAT AS m_minutes,
       {", ".join(f"{stat} AS m_{stat}" for stat in BOX_SCORE_STATS)}
FROM lines WHERE game_date_est IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY game_date_est, team_id, player_id) = 1"""

_TOTALS = """count(*) AS line_count, count(*) FILTER (regexp_matches(comment, 'DNP|DND|NWT')) AS missed_count,
    missed_count / line_count AS missed_share, coalesce(sum(pts), 0)::BIGINT AS total_points,
    coalesce(sum(pts) FILTER (team_id = home_team_id), 0)::BIGINT AS home_points"""

FACT_ROLLUPS = f"""
WITH {_LINES}
SELECT 'player_team' AS level, player_id, team_id, NULL::INT AS season, {_TOTALS} FROM lines GROUP BY player_id, team_id
UNION ALL SELECT 'player_season', player_id, NULL, season, {_TOTALS} FROM lines GROUP BY player_id, season
UNION ALL SELECT 'team', NULL, team_id, NULL, {_TOTALS} FROM lines GROUP BY team_id
UNION ALL SELECT 'all', NULL, NULL, NULL, {_TOTALS} FROM lines HAVING count(*) > 0"""

PLAYERS_CUMULATIVE_SEASONS = f"""
WITH {_LINES},
totals AS (
    SELECT player_id, season, count(DISTINCT game_id) AS games, sum(coalesce(pts, 0))::BIGINT AS pts,
           sum(coalesce(reb, 0))::BIGINT AS reb, sum(coalesce(ast, 0))::BIGINT AS ast
    FROM lines WHERE season IS NOT NULL GROUP BY ALL
)
SELECT player_id, list(struct_pack(season, games, pts, reb, ast) ORDER BY season) AS seasons,
       (SELECT max(season) FROM totals) AS current_season,
       (SELECT max(season) FROM totals) - max(season) AS seasons_since_active
FROM totals GROUP BY player_id"""

_GAME_ORDER = "ORDER BY game_date_est, game_id, team_id"

PLAYER_TEAM_HISTORY = f"""
WITH {_LINES},
placed AS (
    SELECT *, rank() OVER (PARTITION BY player_id {_GAME_ORDER}) AS place,
           place - rank() OVER (PARTITION BY player_id, team_id {_GAME_ORDER}) AS run
    FROM lines WHERE game_date_est IS NOT NULL
)
SELECT player_id, (rank() OVER (PARTITION BY player_id ORDER BY min(place)) - 1)::INT AS stint, team_id,
       min(game_date_est) AS start_date, max(game_date_est) AS end_date, count(*) AS games
FROM placed GROUP BY player_id, team_id, run"""

PLAYER_SCORING_STREAKS = f"""
WITH {_LINES},
placed AS (
    SELECT *, count(*) FILTER (pts < 10) OVER (PARTITION BY player_id {_GAME_ORDER}) AS misses
    FROM lines WHERE game_date_est IS NOT NULL AND pts IS NOT NULL
)
SELECT player_id, count(*) AS streak_games, sum(pts)::BIGINT AS streak_points,
       min(game_date_est) AS start_date, max(game_date_est) AS end_date
FROM placed WHERE pts >= 10 GROUP BY player_id, misses
QUALIFY rank() OVER (PARTITION BY player_id ORDER BY count(*) DESC, misses) = 1"""

BOX_SCORE_RECONCILIATION = f"""
WITH {_LINES},
sides AS (
    SELECT game_id, 'home' AS side, home_team_id AS team_id, pts_home AS reported_points FROM ({UNIQUE_GAMES})
    UNION ALL SELECT game_id, 'visitor', visitor_team_id, pts_away FROM ({UNIQUE_GAMES})
),
summed AS (
    SELECT *,
           (SELECT sum(pts) FROM lines WHERE game_id = sides.game_id AND team_id = sides.team_id)::BIGINT
               AS line_points,
           (SELECT sum(pts) FROM game_details WHERE game_id = sides.game_id AND team_id = sides.team_id)::BIGINT
               AS raw_points
    FROM sides
)
SELECT *, CASE WHEN reported_points IS NULL OR line_points IS NULL THEN 'unknown'
               WHEN reported_points = line_points THEN 'match' ELSE 'mismatch' END AS status
FROM summed"""
