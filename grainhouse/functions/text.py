"""Strict string parsers and JSON serialization.

Spark's casts are lenient: they accept signs, exponents, time zones and partial times. Each parser
validates the entire string against its format first and returns null if it does not match.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    lit,
    named_struct,
    split_part,
    to_json,
    when,
)

ID_TYPE = "decimal(20,0)"

# The patterns end in \z because $ would also accept a trailing line break.
_ID_PATTERN = r"^[0-9]{1,20}\z"
_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"
_MINUTES_PATTERN = r"^[0-9]+(:[0-9]+)?\z"


def parse_id(text: Column) -> Column:
    """Parse an id of 1 to 20 digits without losing precision, even beyond the bigint range."""
    return when(text.rlike(_ID_PATTERN), text.try_cast(ID_TYPE))


def parse_timestamp(text: Column) -> Column:
    """A real, zoneless date and time such as `2023-01-05 17:03:09.25`, with a space or a `T`."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_minutes(text: Column) -> Column:
    """Parse `MM:SS` or `MM` into fractional minutes."""
    minutes, seconds = (
        split_part(text, lit(":"), lit(part)).try_cast("double") for part in (1, 2)
    )
    return when(
        text.rlike(_MINUTES_PATTERN), minutes + coalesce(seconds, lit(0.0)) / 60
    )


def has_marker(text: Column | str, marker: str) -> Column:
    """Return whether `text` contains `marker` (case-sensitive). Null text yields false."""
    return coalesce(contains(text, lit(marker)), lit(False))


def to_json_object(fields: Mapping[str, Column | str]) -> Column:
    """Serialize `fields` as a compact JSON object, preserving key order and null values."""
    names_and_values = [
        part for name, value in fields.items() for part in (lit(name), value)
    ]
    return to_json(named_struct(*names_and_values), {"ignoreNullFields": "false"})
