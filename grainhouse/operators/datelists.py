"""Activity date lists: all of an entity's active days in one array, newest first.

*Activity* is a DataFrame with one row per entity and `date`, as produced by `active_days`. Events
are deduplicated to this grain before any list is built, so even a hot key has one row per day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    date_sub,
    datediff,
    explode,
    get,
    greatest,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    to_date,
)

from grainhouse.functions.arrays import concat_non_null, span
from grainhouse.functions.dates import day_literal
from grainhouse.operators.constraints import drop_null_rows
from grainhouse.operators.joins import null_safe_outer_join
from grainhouse.operators.sizing import backfill_tasks, estimate_row_bytes

# In-memory size of an empty list and of each date element.
_LIST_BYTES, _DATE_BYTES = 32, 4


def active_days(
    events: DataFrame, keys: Sequence[str], timestamp_col: str = "event_time"
) -> DataFrame:
    """Return the distinct pairs of entity and `date`, ignoring events with a null key or timestamp."""
    return (
        drop_null_rows(events, [*keys, timestamp_col])
        .select(*keys, to_date(timestamp_col).alias("date"))
        .distinct()
    )


def build_datelists(
    activity: DataFrame, keys: Sequence[str], dates_col: str
) -> DataFrame:
    """Return one row per entity, with all its active days collected in `dates_col`."""
    return activity.groupBy(*keys).agg(
        sort_array(collect_list("date"), asc=False).alias(dates_col)
    )


def datelist_snapshot(
    activity: DataFrame, keys: Sequence[str], dates_col: str, day: date | None
) -> DataFrame:
    """Build the snapshot for `day` directly from all activity, without building earlier snapshots."""
    as_of = day_literal(day)
    return build_datelists(
        activity.filter(col("date") <= as_of), keys, dates_col
    ).withColumn("date", as_of)


def datelist_step(
    previous_snapshot: DataFrame,
    activity: DataFrame,
    keys: Sequence[str],
    dates_col: str,
    day: date,
) -> DataFrame:
    """Build the snapshot for `day` incrementally: prepend the day for active entities and keep other lists as is."""
    current_activity = activity.filter(col("date") == day).select(
        *keys, array("date").alias("_today")
    )
    joined = null_safe_outer_join(
        previous_snapshot.select(*keys, dates_col), current_activity, keys
    )
    return joined.select(
        *keys,
        concat_non_null("_today", dates_col).alias(dates_col),
        lit(day).alias("date"),
    )


def datelist_backfill(
    activity: DataFrame,
    keys: Sequence[str],
    dates_col: str,
    end: date | None,
    start: date | None = None,
) -> DataFrame:
    """Build every snapshot from an entity's first active day, or from `start`, through `end`.

    Equivalent to one `datelist_step` per day, but with a single shuffle: each snapshot is a suffix of
    the final list, valid from one active day until the next. An initial job estimates the snapshots'
    size to choose enough partitions for a writer to sort each one in memory.
    """
    end_date = day_literal(end)
    activity = activity.filter(col("date") <= end_date)
    num_partitions = backfill_tasks(
        activity,
        keys,
        snapshots=datediff(end_date, greatest("date", day_literal(start))) + 1,
        fixed=estimate_row_bytes(activity, [*keys, "date"]) + _LIST_BYTES,
        added=lit(_DATE_BYTES),
    )
    datelists = build_datelists(
        activity.repartition(num_partitions, *keys), keys, dates_col
    )
    position = col("_position")
    suffixes = datelists.select(
        "*", posexplode(dates_col).alias("_position", "_active")
    ).select(
        *keys,
        F.slice(dates_col, position + 1, size(dates_col)).alias(dates_col),
        greatest("_active", day_literal(start)).alias("_from"),
        coalesce(date_sub(get(dates_col, position - 1), 1), end_date).alias("_until"),
    )
    return suffixes.select(
        *keys, dates_col, explode(span(col("_from"), col("_until"))).alias("date")
    )


def datelist_repairs(
    datelists: DataFrame, late_activity: DataFrame, keys: Sequence[str], dates_col: str
) -> DataFrame:
    """Merge late-arriving activity into the date lists, in sorted order, and return the lists that changed.

    `added_dates` holds the days missing from the existing list, and `is_new` marks entities that had
    no list. Entities whose late-arriving days are all already present are omitted.
    """
    existing = datelists.select(*keys, col(dates_col).alias("_known"))
    added_dates = coalesce(array_except("_late", "_known"), "_late")
    return (
        build_datelists(late_activity, keys, "_late")
        .join(existing, list(keys), "left")
        .withColumn("added_dates", sort_array(added_dates, asc=False))
        .filter("size(added_dates) > 0")
        .select(
            *keys,
            "added_dates",
            sort_array(concat_non_null("added_dates", "_known"), asc=False).alias(
                dates_col
            ),
            isnull("_known").alias("is_new"),
        )
    )
