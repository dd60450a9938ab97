"""Message passing over directed edges that are partitioned once and reused in every iteration."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from grainhouse.operators.joins import get_shuffle_partitions
from grainhouse.sources.scratch import cached

# Edge lists up to this size (a few megabytes) are broadcast instead of partitioned.
MAX_BROADCAST_LINKS = 200_000


@contextmanager
def sending_along(
    links: DataFrame, source: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins the materialized `links` to a DataFrame of node values on `source`.

    The edges are partitioned by `source` and cached, so each call shuffles only the values; lost
    partitions are recomputed from storage. A source with more edges than an average partition holds is
    salted across all partitions, and only its value is replicated. There are fewer such hot keys than
    partitions, so they can be inlined in the query plan.
    """
    num_edges = links.count()
    num_partitions = get_shuffle_partitions(links)
    if num_edges <= MAX_BROADCAST_LINKS:
        yield lambda values: values.join(broadcast(links), source)
        return

    hot_sources = (
        links.groupBy(source).count().filter(col("count") > num_edges / num_partitions)
    )
    hot_hashes = [row[0] for row in hot_sources.select(xxhash64(source)).collect()]
    num_salts = when(xxhash64(source).isin(hot_hashes), num_partitions).otherwise(1)
    join_keys = [source]
    if hot_hashes:
        links = links.withColumn("_salt", pmod(F.hash(*links.columns), num_salts))
        join_keys.append("_salt")
    partitioned_edges = links.repartition(
        num_partitions, *join_keys
    ).sortWithinPartitions(*join_keys)

    def join_to_edges(values: DataFrame) -> DataFrame:
        if hot_hashes:
            values = values.withColumn(
                "_salt", explode(sequence(lit(0), num_salts - 1))
            )
        return partitioned_edges.join(values.hint("merge"), join_keys).drop("_salt")

    with cached(partitioned_edges):
        partitioned_edges.count()
        yield join_to_edges
