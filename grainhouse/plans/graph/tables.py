"""Vertex and edge tables of the property graph. Both are partitioned by type; each load overwrites its partition."""

from grainhouse.sources.specs import TableSpec

# Allowed vertex and edge types.
VERTEX_TYPES = ("player", "team", "game")
EDGE_TYPES = ("plays_against", "shares_team", "plays_in", "plays_on")

VERTICES = TableSpec(
    "vertices",
    dict.fromkeys(("identifier", "type", "properties"), "string"),
    key=("identifier", "type"),
    partition_by="type",
    domains={"type": VERTEX_TYPES},
)

_EDGE_KEY = (
    "subject_identifier",
    "subject_type",
    "object_identifier",
    "object_type",
    "edge_type",
)

EDGES = TableSpec(
    "edges",
    dict.fromkeys((*_EDGE_KEY, "properties"), "string"),
    key=_EDGE_KEY,
    partition_by="edge_type",
    domains={
        "subject_type": VERTEX_TYPES,
        "object_type": VERTEX_TYPES,
        "edge_type": EDGE_TYPES,
    },
)
