"""Date expressions over `timestamp_ntz` values, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, isnotnull, lit

ONE_DAY = timedelta(days=1)


def day_literal(day: date | None) -> Column:
    """Return a date literal. None (the max date of an empty log) becomes a null, which matches no rows."""
    return lit(day).cast("date")


def in_date_range(
    timestamp_col: str, first: date | None = None, last: date | None = None
) -> Column:
    """Return whether `timestamp_col` falls on a date from `first` through `last`. None leaves that side unbounded."""
    condition = isnotnull(timestamp_col)
    if first is not None:
        condition &= col(timestamp_col) >= lit(first).cast("timestamp_ntz")
    if last is not None:
        condition &= col(timestamp_col) < date_add(lit(last), 1).cast("timestamp_ntz")
    return condition


def date_range(first: date, last: date) -> list[date]:
    """Return the dates from `first` to `last`, inclusive."""
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]
