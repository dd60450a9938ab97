"""The source checks in DuckDB SQL, over views named after the sources. The tests compare both."""

TABLE_SCAN = "SELECT * FROM game_details"

LATEST_PERIOD = """
SELECT 'actor_films' AS table_name, max(year)::VARCHAR AS latest_period FROM actor_films
UNION ALL SELECT 'games', strftime(max(game_date_est), '%Y-%m-%d') FROM games
UNION ALL SELECT 'web_events', strftime(max(event_time), '%Y-%m-%d') FROM web_events"""

PRIMARY_KEY_CHECK = """
WITH keys AS (
    SELECT 'games' AS table_name, [game_id]::VARCHAR[] AS parts FROM games
    UNION ALL SELECT 'teams', [team_id]::VARCHAR[] FROM teams
    UNION ALL SELECT 'game_details', [game_id, team_id, player_id]::VARCHAR[] FROM game_details
    UNION ALL SELECT 'actors', [actor, year::VARCHAR] FROM (SELECT DISTINCT actor, actorid, year FROM actor_films)
)
SELECT table_name, parts[1] AS key_1, parts[2] AS key_2, parts[3] AS key_3, count(*) AS row_count,
       if(list_count(parts) < len(parts), 'null_key', 'duplicate_key') AS problem
FROM keys GROUP BY table_name, parts HAVING row_count > 1 OR problem = 'null_key'"""

ENUM_DOMAIN_CHECK = """
SELECT 'game_details' AS table_name, 'start_position' AS column_name, start_position AS label, count(*) AS row_count
FROM game_details WHERE start_position NOT IN ('F', 'C', 'G') GROUP BY start_position
UNION ALL SELECT 'games', 'home_team_wins', home_team_wins::VARCHAR, count(*)
FROM games WHERE home_team_wins NOT IN (0, 1) GROUP BY home_team_wins"""

SOURCE_ORPHAN_CHECK = """
SELECT link, missing_id, count(*) AS row_count FROM (
    SELECT 'game' AS link, game_id::VARCHAR AS missing_id FROM game_details ANTI JOIN games USING (game_id)
    UNION ALL SELECT 'team', team_id::VARCHAR FROM game_details ANTI JOIN teams USING (team_id)
    UNION ALL SELECT 'device', device_id::VARCHAR FROM web_events ANTI JOIN devices USING (device_id)
) WHERE missing_id IS NOT NULL GROUP BY ALL"""
