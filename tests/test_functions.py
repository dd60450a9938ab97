"""Tests for column expressions against hand-computed expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from grainhouse.functions.arrays import concat_non_null, span, total
from grainhouse.functions.bitmask import (
    is_recently_active,
    build_datelist_mask,
    format_mask,
    count_recent_active_days,
)
from grainhouse.functions.dates import in_date_range
from grainhouse.functions.labels import classify
from grainhouse.functions.text import (
    has_marker,
    to_json_object,
    parse_id,
    parse_minutes,
    parse_timestamp,
)
from tests.building import january


@pytest.fixture
def check(frame):
    """Return a helper that checks an expression over column `x` against (input, expected) pairs."""

    def check_cases(dtype, expression, cases):
        inputs = frame(f"x {dtype}", [(value,) for value, _ in cases])
        assert [tuple(row) for row in inputs.select("x", expression).collect()] == cases

    return check_cases


def test_classify_uses_exclusive_thresholds_and_propagates_null(check):
    label = classify(col("x"), {"average": 6, "star": 8, "good": 7}, "bad")
    check(
        "double",
        label,
        [(8.25, "star"), (8.0, "good"), (7.0, "average"), (6.0, "bad"), (None, None)],
    )


def test_span_returns_null_for_descending_range(check):
    check(
        "int",
        span(col("x"), lit(3)),
        [(1, [1, 2, 3]), (3, [3]), (4, None), (None, None)],
    )


def test_concat_non_null_skips_null_arrays(check):
    check("array<int>", concat_non_null("x", lit([9])), [([1], [1, 9]), (None, [9])])
    check("array<int>", concat_non_null(lit([9]), "x"), [([1], [9, 1]), (None, [9])])


def test_total_skips_nulls_and_does_not_overflow(check):
    check(
        "array<int>",
        total("x"),
        [([], 0), ([1, None], 1), ([2**31 - 1] * 2, 2**32 - 2)],
    )


@pytest.mark.parametrize(
    ("first_age", "masks"),
    [(0, [0xA0000000, 0x80000000, 1, 0]), (1, [0x40000000, 0, 2, 1])],
)
def test_datelist_mask_stores_latest_day_in_most_significant_bit(
    check, first_age, masks
):
    date_lists = [
        [january(3), january(1)],
        [january(9), january(3), january(3)],
        [date(2022, 12, 3)],
        [date(2022, 12, 2)],
    ]
    check(
        "array<date>",
        build_datelist_mask("x", january(3), first_age=first_age),
        list(zip(date_lists, masks, strict=True)),
    )


def test_datelist_mask_ignores_days_before_window_start(check):
    mask = build_datelist_mask("x", january(3), window_start=january(1))
    check(
        "array<date>", mask, [([january(1), date(2022, 12, 31)], 0x20000000), ([], 0)]
    )


def test_mask_formatting_and_activity_metrics(check):
    check(
        "bigint",
        format_mask("x"),
        [(0, "0" * 32), (0xA0000001, "101" + "0" * 28 + "1")],
    )
    check("bigint", count_recent_active_days("x"), [(0, 0), (0xFFFFFFFF, 32)])
    check(
        "bigint", is_recently_active("x", days=7), [(1 << 25, True), (1 << 24, False)]
    )


def test_in_date_range_includes_midnight_through_last_microsecond(check):
    cases = [
        (datetime(2023, 1, 4, 23, 59, 59, 999999), False),
        (datetime(2023, 1, 5), True),
        (datetime(2023, 1, 5, 23, 59, 59, 999999), True),
        (datetime(2023, 1, 6), False),
        (None, False),
    ]
    check("timestamp_ntz", in_date_range("x", january(5), january(5)), cases)


# The malformed inputs in the next three tests are synthetic.
def test_parse_minutes(check):
    malformed = [
        "12.0:30",
        "-3:10",
        "8:15:00",
        "12:",
        ":30",
        " 12",
        "12\n",
        "n/a",
        "",
        None,
    ]
    check(
        "string",
        parse_minutes(col("x")),
        [("12:30", 12.5), ("12", 12.0), *((text, None) for text in malformed)],
    )


def test_parse_id_preserves_precision(check):
    malformed = ["-7", "+7", "7.0", "7e2", "7\n", "٧", "0" * 21, "", None]
    cases = [
        ("18446744073709551615", Decimal(2**64 - 1)),
        ("007", Decimal(7)),
        *((text, None) for text in malformed),
    ]
    check("string", parse_id(col("x")), cases)


def test_parse_timestamp_requires_valid_complete_input_without_time_zone(check):
    malformed = [
        "2023-02-29 10:00:00",
        "2023-01-05 24:00:00",
        "2023-01-05 17:03",
        "2023-01-05 17:03:09+02:00",
    ]
    cases = [
        ("2023-01-05T17:03:09.25", datetime(2023, 1, 5, 17, 3, 9, 250000)),
        ("1500-01-01 00:00:00", datetime(1500, 1, 1)),
        *((text, None) for text in [*malformed, "0000-01-01 00:00:00"]),
    ]
    check("string", parse_timestamp(col("x")), cases)


def test_markers_are_case_sensitive(check):
    check(
        "string",
        has_marker("x", "DND"),
        [("out, DND", True), ("DNd", False), (None, False)],
    )


def test_to_json_object_preserves_key_order_nulls_and_unicode(check):
    cases = [(None, '{"z":null,"a":1}'), ('é "\\', '{"z":"é \\"\\\\","a":1}')]
    check("string", to_json_object({"z": "x", "a": lit(1)}), cases)
