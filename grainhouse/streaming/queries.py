"""Queries that replay a full source through a streaming job, restarting it between batches, and return its table."""

from pyspark.sql import DataFrame, SparkSession

from grainhouse.sources.raw import Sources
from grainhouse.sources.tables import Warehouse
from grainhouse.streaming import jobs
from grainhouse.streaming.runner import StreamJob


def stream_dedupe_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return deduplicated events, keeping the first row seen per user, device and event time."""
    return _replay_job(jobs.CLEAN_EVENTS, spark, sf_dir).drop("date")


def stream_daily_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the event count per user and day."""
    return _replay_job(jobs.DAILY_HITS, spark, sf_dir)


def stream_host_sliding_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hit counts per host over one-hour windows that slide every 15 minutes."""
    return _replay_job(jobs.SLIDING_HITS, spark, sf_dir)


def stream_user_devices_cumulated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the list of active dates per user and browser."""
    return _replay_job(jobs.DEVICE_DATELISTS, spark, sf_dir)


def stream_user_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return user sessions, split on inactivity gaps longer than 30 minutes."""
    return _replay_job(jobs.SESSIONS, spark, sf_dir)


def stream_host_activity_reduced(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly arrays of deduplicated hit counts per host."""
    return _replay_job(jobs.HOST_ARRAYS, spark, sf_dir)


def stream_game_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one enriched box-score row per game, team and player."""
    return _replay_job(jobs.GAME_FACTS, spark, sf_dir)


def stream_scd2_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each actor's class and activity, through the latest year seen."""
    return _replay_job(jobs.ACTOR_HISTORY, spark, sf_dir)


def _replay_job(job: StreamJob, spark: SparkSession, sf_dir: str) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    job.replay(Sources(spark, sf_dir), warehouse)
    return job.read(warehouse)
