"""Streaming job definitions: the source, micro-batch handler and target table of each job."""

from grainhouse.plans.games.tables import GAME_DETAILS_KEY
from grainhouse.plans.traffic.summaries import HIT_KEY
from grainhouse.sources.raw import SCHEMAS
from grainhouse.streaming import actors, games, tables, traffic
from grainhouse.streaming.runner import StreamJob

CLEAN_EVENTS = StreamJob(
    "web_events",
    list(SCHEMAS["web_events"]),
    traffic.append_unique_events,
    tables.CLEAN_EVENTS,
)
DAILY_HITS = StreamJob(
    "web_events",
    ["user_id", "event_time"],
    traffic.count_daily_hits,
    traffic.USER_DAILY_HITS,
)
SLIDING_HITS = StreamJob(
    "web_events",
    ["user_id", "host", "event_time"],
    traffic.count_sliding_hits,
    traffic.HOST_SLIDING_HITS,
)
DEVICE_DATELISTS = StreamJob(
    "web_events", HIT_KEY, traffic.extend_device_datelists, traffic.USER_DEVICES_CURRENT
)
SESSIONS = StreamJob(
    "web_events",
    ["user_id", "event_time"],
    traffic.extend_sessions,
    traffic.USER_SESSIONS,
)
HOST_ARRAYS = StreamJob(
    "web_events",
    [*HIT_KEY, "host"],
    traffic.update_host_arrays,
    traffic.HOST_ACTIVITY_CURRENT,
    traffic.track_hit_owners,
)
GAME_FACTS = StreamJob(
    "game_details",
    [*GAME_DETAILS_KEY, *tables.GAME_STATS],
    games.append_game_facts,
    tables.GAME_FACTS,
)
ACTOR_HISTORY = StreamJob(
    "actor_films",
    ["actorid", "year", "rating"],
    actors.merge_credits,
    actors.ACTOR_CLASS_HISTORY,
    actors.track_ratings,
)

_ALL_JOBS = (
    CLEAN_EVENTS,
    DAILY_HITS,
    SLIDING_HITS,
    DEVICE_DATELISTS,
    SESSIONS,
    HOST_ARRAYS,
    GAME_FACTS,
    ACTOR_HISTORY,
)
JOBS = {job.name: job for job in _ALL_JOBS}
