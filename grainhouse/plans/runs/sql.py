"""The runs' reports in DuckDB SQL, over views named after the sources. The tests compare both."""

from grainhouse.plans.actors.sql import (
    ACTORS_CUMULATIVE_BACKFILL,
    ENTITY_HISTORY,
    SCD2_BACKFILL,
    actor_history_sql,
)
from grainhouse.plans.games.sql import FCT_GAME_DETAILS
from grainhouse.plans.graph.sql import GRAPH_PLAYS_IN_EDGES, GRAPH_VERTEX_COUNTS
from grainhouse.plans.traffic.sql import (
    BROWSER_DAYS,
    HOST_DAYS,
    HOST_HIT_ARRAYS,
    HOST_HITS,
    LAST_DAY,
    METRIC_ARRAY_BACKFILL,
    USER_DAYS,
)

# Per activity table: its daily summary, what makes a row of it, and what the summary adds to its total.
_ACTIVITY_TABLES = {
    "users_cumulated": (USER_DAYS, "user_id", "1"),
    "user_devices_cumulated": (BROWSER_DAYS, "user_id, browser_type", "1"),
    "host_activity_datelist": (HOST_DAYS, "host", "1"),
    "array_metrics": (USER_DAYS, "user_id, last_day(day)", "amount"),
    "host_activity_reduced": (HOST_HITS, "host, last_day(day)", "amount"),
}


def _activity_totals_sql(days: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, count(DISTINCT ({row})) AS row_count,
                   coalesce(sum({amount}), 0)::BIGINT AS total
            FROM ({summary}) WHERE {days}"""
        for name, (summary, row, amount) in _ACTIVITY_TABLES.items()
    )


DAILY_RUN_RESUME = _activity_totals_sql("day <= '2023-02-01'")

YEARLY_RUN_RESUME = f"""
SELECT current_year, count(DISTINCT actorid) AS actor_count,
       count(DISTINCT actorid) FILTER (year = current_year) AS active_count, count(actorid) AS film_count,
       (SELECT count(*) FROM ({actor_history_sql(2021)}) WHERE start_year = loaded.current_year) AS runs_started
FROM (VALUES (2020), (2021)) AS loaded(current_year)
LEFT JOIN actor_films ON year <= current_year AND actorid IS NOT NULL
GROUP BY current_year"""

WAREHOUSE_REBUILD = f"""
SELECT table_name, row_count FROM ({_activity_totals_sql("true")})
UNION ALL SELECT 'actors', count(*) FROM ({ACTORS_CUMULATIVE_BACKFILL})
UNION ALL SELECT 'actors_history_scd', count(*) FROM ({SCD2_BACKFILL})
UNION ALL SELECT 'vertices', coalesce(sum(vertex_count), 0)::BIGINT FROM ({GRAPH_VERTEX_COUNTS})
UNION ALL SELECT 'edges', count(*) FROM ({GRAPH_PLAYS_IN_EDGES})
UNION ALL SELECT 'fct_game_details', count(*) FROM ({FCT_GAME_DETAILS})"""

_MASK = "sum(if(newest - day BETWEEN 1 AND 30, 2 ** (32 - (newest - day)), 0))::BIGINT"

WAREHOUSE_REPORT = f"""
WITH snapshot AS (SELECT {LAST_DAY} AS newest),
arrays AS (
    SELECT * EXCLUDE (user_id) FROM ({METRIC_ARRAY_BACKFILL}) UNION ALL SELECT * EXCLUDE (host) FROM ({HOST_HIT_ARRAYS})
),
days AS (SELECT metric_name, month_start + unnest(range(31))::INT AS day, unnest(metric_array) AS amount FROM arrays)
SELECT 'user_mask' AS report, user_id::VARCHAR AS entity, NULL::VARCHAR AS detail, newest::VARCHAR AS period,
       {_MASK} AS value
FROM ({USER_DAYS}), snapshot GROUP BY user_id, newest
UNION ALL SELECT 'browser_mask', user_id::VARCHAR, browser_type, newest::VARCHAR, {_MASK}
          FROM ({BROWSER_DAYS}), snapshot GROUP BY user_id, browser_type, newest
UNION ALL SELECT 'array_length', metric_name, len(metric_array)::VARCHAR, month_start::VARCHAR, count(*)
          FROM arrays GROUP BY ALL
UNION ALL SELECT 'daily_sum', metric_name, NULL, day::VARCHAR, sum(amount)::BIGINT
          FROM days WHERE amount IS NOT NULL GROUP BY metric_name, day
UNION ALL SELECT 'actor_history', actorid, quality_class, current_year::VARCHAR, len(films) FROM ({ENTITY_HISTORY})
UNION ALL SELECT 'vertex_count', type, NULL, NULL, vertex_count FROM ({GRAPH_VERTEX_COUNTS})"""
