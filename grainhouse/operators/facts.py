"""Fact tables: deduplicated detail rows, enriched with header columns and validated against a grain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from grainhouse.operators.constraints import any_null, drop_null_rows
from grainhouse.operators.dedup import dedupe
from grainhouse.operators.joins import lookup_join, null_safe_semi_join
from grainhouse.operators.sizing import broadcast_if_small
from grainhouse.sources.scratch import materialize


def build_fact_table(
    details: DataFrame,
    headers: DataFrame,
    detail_key: Sequence[str],
    join_keys: Sequence[str],
    grain: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Join details to headers and return (facts, rejects), which together have one row per matched `detail_key`.

    A reject's `reason` is 'null_key', or 'duplicate_key' for *all* rows that share a `grain` value, since the
    correct one is unknown. The grain consists of key and header columns. Duplicates are detected from those
    columns alone, which avoids caching or sorting the wide rows. Facts are deduplicated in a shuffle by
    `grain`, which the key check on write reuses. The rejects are built by joining only the rejected details.
    """
    details, headers = drop_null_rows(details, join_keys), broadcast_if_small(
        dedupe(drop_null_rows(headers, join_keys), join_keys)
    )
    key_values = lookup_join(details, headers, list(join_keys)).select(
        *dict.fromkeys([*grain, *detail_key])
    )
    grain_counts = (
        drop_null_rows(key_values, grain)
        .repartition(*grain)
        .distinct()
        .groupBy(*grain)
        .count()
    )
    duplicate_keys = materialize(
        grain_counts.filter("count > 1").select(
            *grain, lit("duplicate_key").alias("reason")
        )
    )
    duplicate_keys = broadcast_if_small(duplicate_keys)

    def enrich_and_validate(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, headers, list(join_keys)).join(
            duplicate_keys, list(grain), "left"
        )
        reason = (
            when(any_null(grain), "null_key").otherwise(col("reason")).alias("reason")
        )
        return joined.select(*dict.fromkeys([*df.columns, *headers.columns]), reason)

    # If duplicates of a detail row can reference different headers, deduplicate before the join.
    candidates = (
        details if set(join_keys) <= set(detail_key) else dedupe(details, detail_key)
    )
    accepted = enrich_and_validate(candidates).filter("reason IS NULL").drop("reason")
    rejected_keys = materialize(
        enrich_and_validate(details)
        .filter("reason IS NOT NULL")
        .select(*detail_key)
        .distinct()
    )
    rejected = enrich_and_validate(
        null_safe_semi_join(details, broadcast_if_small(rejected_keys), detail_key)
    ).filter("reason IS NOT NULL")
    facts = dedupe(
        accepted.repartition(*grain), list(dict.fromkeys([*detail_key, *grain]))
    )
    return facts, dedupe(rejected, detail_key)
