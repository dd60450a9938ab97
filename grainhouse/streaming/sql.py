"""DuckDB reference queries over the full sources. Tests compare the streaming jobs' output against them."""

from grainhouse.plans.actors.sql import actor_history_sql
from grainhouse.plans.traffic.sql import BROWSER_DAYS, DAILY_HITS, HOST_HIT_ARRAYS

STREAM_DAILY_HITS = DAILY_HITS

STREAM_HOST_ACTIVITY_REDUCED = HOST_HIT_ARRAYS

STREAM_SCD2_HISTORY = f"SELECT * EXCLUDE (actor) FROM ({actor_history_sql()})"

STREAM_USER_DEVICES_CUMULATED = f"""
SELECT user_id, browser_type, list(day ORDER BY day DESC) AS device_activity_datelist
FROM ({BROWSER_DAYS}) GROUP BY ALL"""

STREAM_HOST_SLIDING_HITS = """
SELECT host, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS hits,
       count(*) - count(user_id) AS anonymous_hits
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM web_events WHERE host IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY host, window_start"""

STREAM_USER_SESSIONS = """
WITH instants AS (
    SELECT user_id, event_time, count(*) AS hits,
           event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY user_id, event_time
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM instants
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, sum(hits)::BIGINT AS hits
FROM numbered GROUP BY user_id, visit"""
