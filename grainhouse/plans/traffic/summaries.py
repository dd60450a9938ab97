"""Aggregate web events to one row per entity and day, the shared first step for all traffic tables."""

from __future__ import annotations

from contextlib import AbstractContextManager
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_distinct, date_trunc, to_date

from grainhouse.operators.constraints import drop_null_rows
from grainhouse.operators.datelists import active_days
from grainhouse.operators.dedup import dedupe
from grainhouse.operators.joins import lookup_join
from grainhouse.operators.metric_arrays import aggregate_daily_metric
from grainhouse.sources.raw import Sources
from grainhouse.sources.scratch import cached

# Deduplication key for hits. `event_time` comes first because it is the cheapest column to sort by.
HIT_KEY = ("event_time", "user_id", "device_id")


def is_late_arrival() -> Column:
    """Return a predicate for events that arrived after their event date and so missed their daily load."""
    return to_date("received_at") > to_date("event_time")


def dedupe_hits(events: DataFrame) -> DataFrame:
    """Deduplicate events on `HIT_KEY`, keeping the minimum host for each hit.

    Repartitioning by user, device and hour colocates repeated ids so they compress well in the shuffle.
    """
    repartitioned = events.withColumn(
        "_hour", date_trunc("hour", "event_time")
    ).repartition("user_id", "device_id", "_hour")
    return dedupe(repartitioned, [*HIT_KEY, "_hour"], keep=["host"]).drop("_hour")


def get_browser_activity(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Return distinct (`user_id`, `browser_type`, `date`) rows; a device with multiple browsers counts for each."""
    browsers = (
        drop_null_rows(devices, ["device_id", "browser_type"])
        .select("device_id", "browser_type")
        .distinct()
    )
    device_days = active_days(events, ["user_id", "device_id"])
    return (
        lookup_join(device_days, browsers, "device_id")
        .select("user_id", "browser_type", "date")
        .distinct()
    )


class TrafficSummaries:
    """Daily aggregates of web events, with counts in the `value` column."""

    def __init__(
        self,
        sources: Sources,
        first: date | None = None,
        last: date | None = None,
        only: Column | None = None,
    ):
        """Select events from `first` through `last`, optionally filtered by the predicate `only`."""
        self._sources = sources
        events = sources.events(first, last)
        self.events = events if only is None else events.filter(only)

    @cached_property
    def user_days(self) -> DataFrame:
        """Daily event counts per signed-in user, including duplicates."""
        return aggregate_daily_metric(self.events, ["user_id"], count("*"))

    @cached_property
    def browser_days(self) -> DataFrame:
        """Active dates per user and browser."""
        return get_browser_activity(self.events, self._sources.read("devices"))

    @cached_property
    def host_days(self) -> DataFrame:
        """Daily signed-in hit counts per host, with 0 for days that had only anonymous hits."""
        return aggregate_daily_metric(
            dedupe_hits(self.events), ["host"], count("user_id")
        )

    @property
    def host_hits(self) -> DataFrame:
        """Daily signed-in hit counts per host, excluding zero counts."""
        return self.host_days.filter("value > 0")

    @property
    def host_visitors(self) -> DataFrame:
        """Daily distinct user counts per host."""
        return aggregate_daily_metric(
            dedupe_hits(drop_null_rows(self.events, ["user_id"])),
            ["host"],
            count_distinct("user_id"),
        )

    def shared(self) -> AbstractContextManager[None]:
        """Return a context manager that caches the summaries used by multiple tables to avoid recomputing them."""
        return cached(self.user_days, self.host_days)
