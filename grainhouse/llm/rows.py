"""DataFrame transformations shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, sha2, unhex

from grainhouse.operators.joins import lookup_join
from grainhouse.sources.scratch import materialize

# Broadcast join threshold. With a few numeric columns per row, this amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types the operators expect."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized `df` if it has at most `MAX_BROADCAST_ROWS` rows.

    Broadcasting avoids shuffling the document texts. Larger inputs fall back to a shuffle join.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded_docs` on `doc_id`, keeping all columns and any rows with a null id."""
    excluded_ids = materialize(excluded_docs.select("doc_id"))
    return docs.join(
        broadcast_if_small(excluded_ids),
        docs["doc_id"] == excluded_ids["doc_id"],
        "left_anti",
    )


def find_exact_duplicates(
    df: DataFrame, key: str, content: Column, keep: Callable[[str], Column]
) -> DataFrame:
    """Return the `key` of each row that duplicates another row's content, along with the key of its `original`.

    `keep` (`F.min` or `F.max`) selects the original among keys with the same content. Only SHA-256
    digests are shuffled, and the result is materialized. Rows with a null key are never duplicates.
    """
    digests = materialize(df.select(key, unhex(sha2(content, 256)).alias("digest")))
    originals = digests.groupBy("digest").agg(
        keep(key).alias("original"), count(key).alias("copies")
    )
    duplicates = lookup_join(digests, originals.filter("copies > 1"), "digest").filter(
        col(key) != col("original")
    )
    return materialize(duplicates.groupBy(key).agg(keep("original").alias("original")))
