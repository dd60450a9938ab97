"""Land raw events in a log partitioned by event date, so that a daily load reads only one partition."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, to_date

from grainhouse.operators.constraints import ConstraintViolation
from grainhouse.sources.raw import EVENT_LOG, Sources
from grainhouse.sources.tables import Table, Warehouse


def land_events(
    events: DataFrame,
    warehouse: Warehouse,
    first: date | None = None,
    last: date | None = None,
) -> Table:
    """Append the `events` received from `first` through `last` to the event log as a new batch.

    An omitted bound leaves the range open-ended. Rows are stored unchanged in their event date
    partition, even if they arrive late; existing files are never rewritten. A previously loaded
    range is skipped, so only load a range after it has ended. A range that partially overlaps
    a loaded range raises ConstraintViolation.
    """
    event_log = warehouse.table(EVENT_LOG)
    first = first or date.min
    last = last or date.max
    loaded_ranges = [
        tuple(map(date.fromisoformat, load_id.split("_")))
        for load_id in event_log.applied_loads()
    ]
    for start, end in loaded_ranges:
        if start <= last and first <= end and (start, end) != (first, last):
            raise ConstraintViolation(
                f"{EVENT_LOG.name}: the arrivals from {start} through {end} are landed already"
            )
    batch = events.filter(
        to_date("received_at").between(first.isoformat(), last.isoformat())
    )
    event_log.append_new(
        _add_log_columns(batch, len(loaded_ranges) + 1), load_id=f"{first}_{last}"
    )
    return event_log


def ensure_partitioned_by_day(sources: Sources, first: date, last: date) -> Sources:
    """Return sources whose events from `first` through `last` are partitioned by day.

    If there is no event log yet, scan the raw events once and write that date range to a temporary log.
    """
    if sources.event_log is not None:
        return sources
    event_log = Warehouse.temporary(sources.spark).table(EVENT_LOG)
    event_log.overwrite(_add_log_columns(sources.events(first, last), 1))
    return replace(sources, event_log=event_log)


def _add_log_columns(events: DataFrame, batch_no: int) -> DataFrame:
    return events.withColumns(
        {"date": to_date("event_time"), "batch_no": lit(batch_no)}
    )
