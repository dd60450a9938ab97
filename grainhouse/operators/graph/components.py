"""Connected components by randomised contraction.

The method is that of Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
The graph shrinks by a constant factor per iteration, so even a long chain converges quickly.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from grainhouse.operators.graph.pairs import symmetrize_edges
from grainhouse.operators.joins import lookup_join
from grainhouse.sources.scratch import materialize

_ORDERED_ITERATIONS = 2


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return each `member` with its `component`: one representative of all members connected through groups.

    A null `group` creates no edges. `memberships` is read several times and should be materialized.
    """
    valid_memberships = memberships.filter("`group` IS NOT NULL")
    representatives = (
        valid_memberships.groupBy("group")
        .agg(F.min("member").alias("low"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    star_edges = (
        lookup_join(valid_memberships, representatives, "group")
        .selectExpr("low", "member AS high")
        .filter("low < high")
    )
    contractions = _contract_edges(materialize(star_edges.distinct()))

    identity = memberships.selectExpr("member AS node", "member AS label").distinct()
    *earlier_contractions, labels = [identity, *contractions]
    for contraction in reversed(earlier_contractions):
        final_labels = labels.selectExpr("node AS label", "label AS final")
        labels = contraction.join(final_labels, "label", "left").selectExpr(
            "node", "coalesce(final, label) AS label"
        )
    return labels.selectExpr("node AS member", "label AS component")


def _contract_edges(edges: DataFrame) -> list[DataFrame]:
    """Merge nodes into their neighbours until no edges remain; return each step's `node` to `label` mapping."""
    contractions = []
    for seed in count():
        if edges.isEmpty():
            break
        # Each group starts as a star centred on its smallest member, so ranking by ID collapses it immediately.
        rank_template = (
            "{0}" if seed < _ORDERED_ITERATIONS else f"xxhash64({seed}, {{0}})"
        )
        labels = materialize(
            symmetrize_edges(edges, "node", "neighbour")
            .groupBy("node")
            .agg(
                expr(f"min_by(neighbour, {rank_template.format('neighbour')}) AS best")
            )
            .selectExpr(
                "node",
                f"if({rank_template.format('best')} < {rank_template.format('node')}, best, node) AS label",
            )
        )
        contractions.append(labels)
        labelled_edges = edges.join(labels.toDF("low", "one"), "low").join(
            labels.toDF("high", "other"), "high"
        )
        contracted_edges = labelled_edges.filter("one != other").selectExpr(
            "least(one, other) AS low", "greatest(one, other) AS high"
        )
        edges = materialize(contracted_edges.distinct())
    return contractions
