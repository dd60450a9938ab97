"""Typed vertices and edges with their properties stored as a JSON object."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, from_json, lit

from grainhouse.functions.text import to_json_object

Properties = Mapping[str, Column | str]


def to_vertices(
    df: DataFrame, id_col: str, vertex_type: str, properties: Properties
) -> DataFrame:
    """Convert each row to a vertex of `vertex_type`, identified by `id_col` cast to a string."""
    return df.select(
        col(id_col).cast("string").alias("identifier"),
        lit(vertex_type).alias("type"),
        to_json_object(properties).alias("properties"),
    )


def to_edges(
    df: DataFrame,
    subject: tuple[str, str],
    edge_type: str,
    target: tuple[str, str],
    properties: Properties,
) -> DataFrame:
    """Convert each row to an edge. `subject` and `target` are (identifier column, vertex type) pairs."""
    endpoint_cols = []
    for role, (id_col, vertex_type) in {"subject": subject, "object": target}.items():
        endpoint_cols += [
            col(id_col).cast("string").alias(f"{role}_identifier"),
            lit(vertex_type).alias(f"{role}_type"),
        ]
    return df.select(
        *endpoint_cols,
        lit(edge_type).alias("edge_type"),
        to_json_object(properties).alias("properties"),
    )


def parse_properties(df: DataFrame, schema: str) -> DataFrame:
    """Flatten the `properties` JSON into typed columns using a DDL `schema`, such as "pts int, team_id bigint"."""
    other_cols = [column for column in df.columns if column != "properties"]
    return df.withColumn("properties", from_json("properties", schema)).select(
        *other_cols, "properties.*"
    )


def find_missing_vertices(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return endpoints missing from `vertices`, with an `edge_count` per `identifier`, `type` and `edge_type`."""
    endpoints = edges.selectExpr(
        "stack(2, subject_identifier, subject_type, object_identifier, object_type) AS (identifier, type)",
        "edge_type",
    )
    edge_counts = endpoints.groupBy("identifier", "type", "edge_type").agg(
        count("*").alias("edge_count")
    )
    return edge_counts.join(vertices, ["identifier", "type"], "left_anti")
