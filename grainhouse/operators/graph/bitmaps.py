"""Sets of integer positions (`seat`) as paged bitmaps: one row of `bits` per occupied `page` of 1,024 positions.

The operations are unrolled into one expression per word so that Spark can use code generation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit, posexplode, sequence

from grainhouse.operators.joins import lookup_join

_WORDS_PER_PAGE = 16
BITS_PER_PAGE = 64 * _WORDS_PER_PAGE


def from_positions(df: DataFrame, *keys: str) -> DataFrame:
    """Build a bitmap of the `seat` positions for each value of `keys`."""
    word_template = f"bit_or(if(seat % {BITS_PER_PAGE} DIV 64 = {{0}}, shiftleft(1L, int(seat % 64)), 0L))"
    return df.groupBy(*keys, page_of_position()).agg(
        _map_words(word_template).alias("bits")
    )


def to_positions(bitmap_df: DataFrame) -> DataFrame:
    """Explode each bitmap into one row per set bit, with its position as `seat`. Other columns are kept."""
    other_cols = bitmap_df.drop("page", "bits").columns
    return (
        bitmap_df.select(
            *other_cols, "page", posexplode("bits").alias("_place", "_word")
        )
        .filter("_word != 0")
        .withColumn("_bit", explode(sequence(lit(0), lit(63))))
        .filter("bit_get(_word, _bit) = 1")
        .select(
            *other_cols, expr(f"page * {BITS_PER_PAGE} + _place * 64 + _bit AS seat")
        )
    )


def union(bitmap_df: DataFrame, *keys: str) -> DataFrame:
    """Return the union of the bitmaps for each value of `keys`."""
    return bitmap_df.groupBy(*keys, "page").agg(
        _map_words("bit_or(bits[{0}])").alias("bits")
    )


def intersect(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
    """Intersect each bitmap in `left` with the bitmap in `right` that matches on `join_keys`."""
    joined = lookup_join(
        left, right.withColumnRenamed("bits", "_mask"), [*join_keys, "page"]
    )
    return joined.withColumn("bits", _map_words("bits[{0}] & _mask[{0}]")).drop("_mask")


def subtract(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
    """Subtract from each bitmap in `left` the bitmap in `right`, if any, that matches on `join_keys`."""
    joined = lookup_join(
        left, right.withColumnRenamed("bits", "_mask"), [*join_keys, "page"], "left"
    )
    return joined.withColumn(
        "bits", _map_words("bits[{0}] & ~nvl(_mask[{0}], 0L)")
    ).drop("_mask")


def size() -> Column:
    """Return an aggregate expression that counts the set bits across a bitmap's pages."""
    return expr(
        f"sum({' + '.join(f'bit_count(bits[{i}])' for i in range(_WORDS_PER_PAGE))})"
    )


def page_of_position() -> Column:
    """Return the `page` that contains a row's `seat` position."""
    return expr(f"seat DIV {BITS_PER_PAGE}").alias("page")


def contains_position() -> Column:
    """Return a condition that is true when a row's `seat` position is set in `bits`; false if `bits` is null."""
    return expr(
        f"bit_get(bits[int(seat % {BITS_PER_PAGE} DIV 64)], int(seat % 64)) <=> 1"
    )


def _map_words(word_template: str) -> Column:
    return expr(
        f"array({', '.join(word_template.format(i) for i in range(_WORDS_PER_PAGE))})"
    )
