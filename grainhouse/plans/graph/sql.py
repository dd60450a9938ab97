"""DuckDB reference SQL for the graph queries, over views named after the sources. Tests compare it with Spark.

These statements naively enumerate every pair of neighbours, which the Spark jobs avoid.
"""

from grainhouse.plans.games.sql import DEDUPE_TEAMS, UNIQUE_GAMES, dedupe_sql

_WINNER = "if(home_team_wins = 1, home_team_id, visitor_team_id)"

_APPEARANCES = f"""
SELECT * FROM ({dedupe_sql("game_details", "game_id, player_id")})
WHERE game_id IS NOT NULL AND player_id IS NOT NULL"""

_ROSTERS = """rosters AS (
    SELECT DISTINCT game_id, team_id, player_id FROM game_details
    WHERE game_id IS NOT NULL AND team_id IS NOT NULL AND player_id IS NOT NULL
)"""

_TEAMMATES = f"""{_ROSTERS},
teammates AS (
    SELECT DISTINCT a.player_id AS player, b.player_id AS mate
    FROM rosters a JOIN rosters b USING (game_id, team_id) WHERE a.player_id != b.player_id
)"""

GRAPH_GAME_VERTICES = f"""
SELECT game_id::VARCHAR AS identifier, 'game' AS type,
       to_json(struct_pack(pts_home, pts_away, winning_team := {_WINNER}))::VARCHAR AS properties
FROM ({UNIQUE_GAMES})"""

GRAPH_PLAYER_VERTICES = """
SELECT player_id::VARCHAR AS identifier, 'player' AS type,
       to_json(struct_pack(
           player_name := max(player_name), number_of_games := count(*), total_points := sum(pts)::BIGINT,
           teams := list(DISTINCT team_id ORDER BY team_id NULLS LAST)
       ))::VARCHAR AS properties
FROM game_details WHERE player_id IS NOT NULL GROUP BY player_id"""

GRAPH_TEAM_VERTICES = f"""
SELECT team_id::VARCHAR AS identifier, 'team' AS type,
       to_json(struct_pack(abbreviation, nickname, city, arena, year_founded := yearfounded))::VARCHAR AS properties
FROM ({DEDUPE_TEAMS}) WHERE team_id IS NOT NULL"""

GRAPH_VERTEX_COUNTS = """
SELECT * FROM (
    SELECT 'game' AS type, count(DISTINCT game_id) AS vertex_count FROM games
    UNION ALL SELECT 'player', count(DISTINCT player_id) FROM game_details
    UNION ALL SELECT 'team', count(DISTINCT team_id) FROM teams
) WHERE vertex_count > 0"""

GRAPH_PLAYS_IN_EDGES = f"""
SELECT player_id::VARCHAR AS subject_identifier, 'player' AS subject_type,
       game_id::VARCHAR AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
       to_json(struct_pack(start_position, pts, team_id, team_abbreviation))::VARCHAR AS properties
FROM ({_APPEARANCES})"""

GRAPH_PLAYS_ON_EDGES = f"""
WITH {_ROSTERS}
SELECT player_id::VARCHAR AS subject_identifier, 'player' AS subject_type,
       team_id::VARCHAR AS object_identifier, 'team' AS object_type, 'plays_on' AS edge_type,
       to_json(struct_pack(num_games := count(*)))::VARCHAR AS properties
FROM rosters GROUP BY player_id, team_id"""


def _player_edges_sql(edge_type: str, team_operator: str) -> str:
    return f"""
    WITH {_ROSTERS}
    SELECT a.player_id::VARCHAR AS subject_identifier, 'player' AS subject_type,
           b.player_id::VARCHAR AS object_identifier, 'player' AS object_type, '{edge_type}' AS edge_type,
           to_json(struct_pack(num_games := count(DISTINCT game_id)))::VARCHAR AS properties
    FROM rosters a JOIN rosters b USING (game_id)
    WHERE a.player_id < b.player_id AND a.team_id {team_operator} b.team_id GROUP BY a.player_id, b.player_id"""


GRAPH_SHARES_TEAM_EDGES = _player_edges_sql("shares_team", "=")

GRAPH_PLAYS_AGAINST_EDGES = _player_edges_sql("plays_against", "!=")

_ALL_EDGES = " UNION ALL ".join(
    f"({edges})"
    for edges in (
        GRAPH_PLAYS_IN_EDGES,
        GRAPH_PLAYS_ON_EDGES,
        GRAPH_SHARES_TEAM_EDGES,
        GRAPH_PLAYS_AGAINST_EDGES,
    )
)

_WHOLE_GRAPH = f"""
SELECT edge_type AS type, subject_identifier, object_identifier, properties FROM ({_ALL_EDGES})
UNION ALL SELECT type, identifier, NULL, properties FROM ({GRAPH_GAME_VERTICES} UNION ALL {GRAPH_PLAYER_VERTICES})"""

GRAPH_SEASON_MERGE = f"""
WITH new AS (SELECT game_id FROM games WHERE season = 2022),
old_games AS (FROM games ANTI JOIN new USING (game_id)),
old_lines AS (FROM game_details ANTI JOIN new USING (game_id)),
earlier AS (WITH games AS (FROM old_games), game_details AS (FROM old_lines) {_WHOLE_GRAPH})
SELECT later.*, if(earlier.type IS NULL, 'inserted', 'updated') AS outcome
FROM ({_WHOLE_GRAPH}) later LEFT JOIN earlier
  ON later.type = earlier.type AND later.subject_identifier = earlier.subject_identifier
 AND later.object_identifier IS NOT DISTINCT FROM earlier.object_identifier
WHERE later.properties IS DISTINCT FROM earlier.properties"""

GRAPH_PLAYER_RECORDS = f"""
WITH names AS (SELECT player_id, max(player_name) AS name FROM game_details GROUP BY player_id)
SELECT player_id::VARCHAR AS identifier, name AS player_name, count(*) AS games,
       count(*) FILTER (team_id = {_WINNER}) AS wins, max(pts) AS max_pts
FROM ({_APPEARANCES}) JOIN names USING (player_id) LEFT JOIN ({UNIQUE_GAMES}) USING (game_id)
GROUP BY player_id, name"""

GRAPH_DANGLING_EDGES = f"""
SELECT object_identifier AS identifier, object_type AS type, edge_type, count(*) AS edge_count
FROM (
    SELECT * FROM ({GRAPH_PLAYS_IN_EDGES}) ANTI JOIN games ON object_identifier = game_id::VARCHAR
    UNION ALL SELECT * FROM ({GRAPH_PLAYS_ON_EDGES}) ANTI JOIN teams ON object_identifier = team_id::VARCHAR
)
GROUP BY ALL"""

GRAPH_TEAMMATE_TRIANGLES = f"""
WITH {_TEAMMATES},
degrees AS (SELECT player, count(*) AS degree FROM teammates GROUP BY player),
closed AS (
    SELECT a.player, count(*) AS found
    FROM teammates a JOIN teammates b ON b.player = a.player AND a.mate < b.mate
    JOIN teammates c ON c.player = a.mate AND c.mate = b.mate GROUP BY a.player
)
SELECT player AS player_id, degree, coalesce(found, 0) AS triangles,
       if(degree = 1, 0, 2 * triangles / (degree * (degree - 1))) AS clustering
FROM degrees LEFT JOIN closed USING (player)"""

GRAPH_MUTUAL_TEAMMATES = f"""
WITH {_TEAMMATES},
paths AS (
    SELECT a.player, b.mate, count(*) AS mutual
    FROM teammates a JOIN teammates b ON b.player = a.mate AND b.mate != a.player GROUP BY ALL
)
SELECT player AS player_id, rank() OVER (PARTITION BY player ORDER BY mutual DESC, mate)::INT AS rank,
       mate AS candidate_id, mutual AS mutual_teammates
FROM paths ANTI JOIN teammates USING (player, mate) QUALIFY rank <= 3"""

PLAYER_PAGERANK = """
WITH RECURSIVE appearances AS (SELECT DISTINCT game_id, player_id FROM game_details),
links AS MATERIALIZED (
    SELECT a.player_id AS giver, b.player_id AS taker, count(*) / sum(count(*)) OVER (PARTITION BY a.player_id) AS part
    FROM appearances a JOIN appearances b USING (game_id) WHERE a.player_id != b.player_id
    GROUP BY a.player_id, b.player_id
),
size AS (SELECT count(DISTINCT giver) AS players FROM links),
scores AS (
    SELECT DISTINCT 0 AS iteration, giver AS player_id, 1 / players AS score FROM links, size
    UNION ALL
    SELECT iteration + 1, taker, 0.15::DOUBLE / players + 0.85 * sum(score * part)
    FROM scores JOIN links ON giver = player_id, size WHERE iteration < 20 GROUP BY iteration, taker, players
)
SELECT player_id, score FROM scores WHERE iteration = 20"""

ACTOR_COSTAR_EDGES = """
SELECT a.actorid AS subject_identifier, b.actorid AS object_identifier, count(DISTINCT filmid) AS num_films
FROM actor_films a JOIN actor_films b USING (filmid) WHERE a.actorid < b.actorid GROUP BY ALL"""

COSTAR_COMMUNITIES = """
WITH RECURSIVE casts AS (SELECT DISTINCT actorid, filmid FROM actor_films WHERE actorid IS NOT NULL),
links AS MATERIALIZED (
    SELECT a.actorid AS listener, b.actorid AS speaker, if(a.actorid = b.actorid, 1, count(*)) AS weight
    FROM casts a JOIN casts b USING (filmid) GROUP BY a.actorid, b.actorid
),
labels AS (
    SELECT DISTINCT 0 AS iteration, listener AS actorid, listener AS community FROM links
    UNION ALL
    SELECT iteration + 1, listener, first(community ORDER BY weight DESC, community)
    FROM (
        SELECT iteration, listener, community, sum(weight) AS weight
        FROM labels JOIN links ON speaker = actorid WHERE iteration < 10 GROUP BY ALL
    )
    GROUP BY iteration, listener
)
SELECT actorid, community, count(*) OVER (PARTITION BY community) AS community_size FROM labels WHERE iteration = 10"""
