"""Incremental and full loads for the date-list tables and monthly metric arrays."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from grainhouse.functions.dates import ONE_DAY, day_literal, date_range
from grainhouse.operators.datelists import (
    datelist_backfill,
    datelist_repairs,
    datelist_snapshot,
    datelist_step,
)
from grainhouse.operators.metric_arrays import (
    backfill_metric_arrays,
    upsert_metric_arrays,
)
from grainhouse.plans.traffic import tables
from grainhouse.plans.traffic.summaries import TrafficSummaries
from grainhouse.sources.scratch import cached, materialize
from grainhouse.sources.specs import TableSpec
from grainhouse.sources.tables import Table, Warehouse


@dataclass(frozen=True)
class DateListLoad:
    """Load job for a date-list table: `dates` names the date-list column and `summary` supplies daily activity."""

    spec: TableSpec
    dates: str
    summary: Callable[[TrafficSummaries], DataFrame]

    @property
    def keys(self) -> list[str]:
        """The columns that identify an entity."""
        return [column for column in self.spec.key if column != "date"]

    def snapshot(self, traffic: TrafficSummaries, day: date | None) -> DataFrame:
        """Build the cumulative snapshot as of `day`."""
        return datelist_snapshot(self._activity(traffic), self.keys, self.dates, day)

    def seed(
        self, traffic: TrafficSummaries, warehouse: Warehouse, day: date | None
    ) -> Table:
        """Write the cumulative snapshot as of `day` as the starting point for incremental loads."""
        table = warehouse.table(self.spec)
        table.overwrite_partitions(self.snapshot(traffic, day), [day])
        return table

    def rebuild(
        self, traffic: TrafficSummaries, warehouse: Warehouse, day: date | None
    ) -> Table:
        """Overwrite the entire table with the snapshot as of `day`."""
        table = warehouse.table(self.spec)
        table.overwrite(self.snapshot(traffic, day))
        return table

    def backfill(
        self,
        traffic: TrafficSummaries,
        warehouse: Warehouse,
        end_date: date | None,
        start_date: date | None = None,
    ) -> Table:
        """Overwrite the snapshot partitions from `start_date` (default: the first active day) through `end_date`."""
        table = warehouse.table(self.spec)
        activity = self._activity(traffic)
        with cached(activity):
            snapshots = datelist_backfill(
                activity, self.keys, self.dates, end_date, start_date
            )
            table.overwrite_partitions(
                snapshots,
                date_range(start_date, end_date) if start_date and end_date else None,
            )
        return table

    def load_day(
        self, traffic: TrafficSummaries, warehouse: Warehouse, day: date
    ) -> Table:
        """Incrementally load `day` by merging only its traffic with the previous day's snapshot."""
        table = warehouse.table(self.spec)
        previous = table.preceding_snapshot(day - ONE_DAY)
        table.overwrite_partitions(
            datelist_step(
                previous, self._activity(traffic), self.keys, self.dates, day
            ),
            [day],
        )
        return table

    def repair(
        self, late_traffic: TrafficSummaries, warehouse: Warehouse, day: date | None
    ) -> DataFrame:
        """Merge late-arriving traffic into the stored snapshot for `day` and return the changed date lists."""
        table = warehouse.table(self.spec)
        activity = self._activity(late_traffic).filter(col("date") <= day_literal(day))
        repairs = materialize(
            datelist_repairs(table.snapshot(day), activity, self.keys, self.dates)
        )
        table.upsert(repairs.withColumn("date", day_literal(day)))
        return repairs

    def _activity(self, traffic: TrafficSummaries) -> DataFrame:
        return self.summary(traffic).select(
            *(col(key).cast(self.spec.columns[key]) for key in self.keys), "date"
        )


@dataclass(frozen=True)
class MetricLoad:
    """Load job for one `metric` in a reduced fact table: `summary` supplies its daily values."""

    spec: TableSpec
    metric: str
    summary: Callable[[TrafficSummaries], DataFrame]

    @property
    def keys(self) -> list[str]:
        """The columns that identify an entity."""
        return [
            column
            for column in self.spec.key
            if column not in ("month_start", "metric_name")
        ]

    def arrays(self, traffic: TrafficSummaries, day: date | None) -> DataFrame:
        """Build the metric arrays for all months through `day`, with exact counts."""
        return backfill_metric_arrays(
            self.summary(traffic), self.keys, self.metric, day
        )

    def seed(
        self, traffic: TrafficSummaries, warehouse: Warehouse, day: date | None
    ) -> Table:
        """Upsert the metric arrays for all traffic through `day`, leaving other metrics unchanged."""
        table = warehouse.table(self.spec)
        table.upsert(self.arrays(traffic, day))
        return table

    def rebuild(
        self, traffic: TrafficSummaries, warehouse: Warehouse, day: date | None
    ) -> Table:
        """Overwrite the entire table with the metric arrays for all traffic through `day`."""
        table = warehouse.table(self.spec)
        table.overwrite(self.arrays(traffic, day))
        return table

    def backfill(
        self,
        traffic: TrafficSummaries,
        warehouse: Warehouse,
        end_date: date,
        start_date: date,
    ) -> Table:
        """Upsert daily values from `start_date` through `end_date`, leaving other days and metrics unchanged."""
        table = warehouse.table(self.spec)
        months = {day.replace(day=1) for day in date_range(start_date, end_date)}
        upserted = upsert_metric_arrays(
            table.read(months),
            self.summary(traffic),
            self.keys,
            self.metric,
            start_date,
            end_date,
        )
        table.overwrite_partitions(upserted, months)
        return table

    def load_day(
        self, traffic: TrafficSummaries, warehouse: Warehouse, day: date
    ) -> Table:
        """Upsert the values for `day` into the stored monthly arrays, using only that day's traffic."""
        return self.backfill(traffic, warehouse, day, day)


USER_DATES = DateListLoad(
    tables.USERS_CUMULATED, "dates_active", attrgetter("user_days")
)
BROWSER_DATES = DateListLoad(
    tables.USER_DEVICES_CUMULATED,
    "device_activity_datelist",
    attrgetter("browser_days"),
)
HOST_DATES = DateListLoad(
    tables.HOST_ACTIVITY_DATELIST, "host_activity_datelist", attrgetter("host_days")
)

SITE_HITS = MetricLoad(tables.ARRAY_METRICS, "site_hits", attrgetter("user_days"))
HOST_HITS = MetricLoad(
    tables.HOST_ACTIVITY_REDUCED, "num_host_hits", attrgetter("host_hits")
)
HOST_VISITORS = MetricLoad(
    tables.HOST_ACTIVITY_REDUCED, "num_visitors", attrgetter("host_visitors")
)

DAILY_LOADS = (USER_DATES, BROWSER_DATES, HOST_DATES, SITE_HITS, HOST_HITS)
