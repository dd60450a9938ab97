"""Bitmasks that encode 32 days of activity, with the latest day in the most significant bit."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    datediff,
    lit,
    lpad,
    shiftright,
    when,
)

MASK_BITS = 32


def build_datelist_mask(
    dates: Column | str,
    as_of: date,
    window_start: date | None = None,
    first_age: int = 0,
) -> Column:
    """Encode an array of dates as a bigint bitmask in [0, 2^32).

    A date's age is the number of days it precedes `as_of`. The most significant bit represents `first_age`:
    0 includes `as_of` itself, 1 covers completed days only. Dates before `window_start`
    or outside the 32-day range are ignored.
    """
    max_age = first_age + MASK_BITS - 1
    if window_start is not None:
        max_age = min(max_age, (as_of - window_start).days)

    def set_day_bit(mask: Column, day: Column) -> Column:
        age = datediff(lit(as_of), day)
        bit = call_function(
            "shiftleft", lit(1).cast("bigint"), MASK_BITS - 1 + first_age - age
        )
        return when(age.between(first_age, max_age), mask.bitwiseOR(bit)).otherwise(
            mask
        )

    return aggregate(dates, lit(0).cast("bigint"), set_day_bit)


def format_mask(mask: Column | str) -> Column:
    """Format the mask as a 32-digit binary string, most significant bit first."""
    return lpad(F.bin(mask), MASK_BITS, "0")


def count_recent_active_days(mask: Column | str, days: int = MASK_BITS) -> Column:
    """Count the bits set for the most recent `days` days."""
    return bit_count(shiftright(mask, MASK_BITS - days))


def is_recently_active(mask: Column | str, days: int = MASK_BITS) -> Column:
    """Return whether any bit is set for the most recent `days` days."""
    return count_recent_active_days(mask, days) > 0
