"""Table specs for the actor dimension, its SCD2 history and the restatement change log."""

from grainhouse.operators.cumulative import CumulativeSpec
from grainhouse.operators.scd import Scd2Spec
from grainhouse.sources.specs import TableSpec

# Exclusive lower bound on an actor's yearly average rating for each quality class.
CLASS_THRESHOLDS = {"star": 8, "good": 7, "average": 6}
LOWEST_CLASS = "bad"
QUALITY_CLASSES = (*CLASS_THRESHOLDS, LOWEST_CLASS)

# The year comes first in the key so that key validation and the partitioned write share one sort.
ACTORS = TableSpec(
    "actors",
    {
        "actor": "string",
        "actorid": "string",
        "films": "array<struct<film:string,votes:int,rating:float,filmid:string>>",
        "quality_class": "string",
        "is_active": "boolean",
        "current_year": "int",
    },
    key=("current_year", "actorid"),
    partition_by="current_year",
    domains={"quality_class": QUALITY_CLASSES},
)

SCD2_COLUMNS = {
    "actorid": "string",
    "quality_class": "string",
    "is_active": "boolean",
    "start_year": "int",
    "end_year": "int",
}

# Partitioned by end year so that a yearly merge never rewrites previously closed versions.
ACTORS_HISTORY = TableSpec(
    "actors_history_scd",
    {"actor": "string", **SCD2_COLUMNS},
    key=("actorid", "start_year"),
    partition_by="end_year",
    domains={"quality_class": QUALITY_CLASSES},
    regroup=True,
)

HISTORY_CHANGES = TableSpec(
    "actors_history_changes",
    {**SCD2_COLUMNS, "change": "string", "listed_since": "date"},
    key=(*SCD2_COLUMNS, "change", "listed_since"),
    partition_by="listed_since",
    domains={"quality_class": QUALITY_CLASSES, "change": ("added", "removed")},
    nullable_key=True,
)

SNAPSHOT_SPEC = CumulativeSpec(
    ["actorid"], "current_year", appended=["films"], carried=["actor", "quality_class"]
)
STATE_SPEC = CumulativeSpec(
    ["actorid"], "current_year", carried=["actor", "quality_class"]
)
HISTORY_SPEC = Scd2Spec(
    ["actorid"],
    "current_year",
    tracked=["quality_class", "is_active"],
    carried=["actor"],
)
