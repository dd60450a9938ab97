"""Sessionization: group each entity's events into sessions separated by an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, window

from grainhouse.operators.constraints import drop_null_rows


def build_partial_sessions(
    events: DataFrame, keys: Sequence[str], gap: timedelta, time_col: str = "event_time"
) -> DataFrame:
    """Aggregate events into one partial session per entity and tumbling window of length `gap`.

    Events in the same window always belong to the same session, so map-side aggregation emits a
    bounded number of rows per entity and day, regardless of event volume.
    """
    time_window = window(time_col, f"{gap // timedelta(microseconds=1)} microseconds")
    return (
        drop_null_rows(events, [*keys, time_col])
        .groupBy(*keys, time_window["start"].alias("_slot"))
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            count("*").alias("hits"),
        )
        .drop("_slot")
    )


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge partial or existing sessions that overlap or are at most `gap` apart."""
    entity_window = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    max_prior_end = F.max("session_end").over(
        entity_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_flag = when(
        col("session_start") <= max_prior_end + lit(gap), 0
    ).otherwise(1)
    return (
        sessions.withColumn("_opens", new_session_flag)
        .withColumn("_session", F.sum("_opens").over(entity_window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("hits").alias("hits"),
        )
        .drop("_session")
    )
