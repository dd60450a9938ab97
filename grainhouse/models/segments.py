"""Segment users by their day-of-week activity patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from grainhouse.operators.datelists import active_days
from grainhouse.sources.raw import Sources
from grainhouse.sources.scratch import materialize
from grainhouse.sources.specs import TableSpec
from grainhouse.sources.tables import Warehouse

SEGMENT_PROFILES = TableSpec(
    "user_segment_profiles",
    {"segment": "int", "users": "bigint", "mean_profile": "array<double>"},
    key=("segment",),
)

_WEEKDAYS = range(7)
_SEEDS = (1, 2, 3)


def build_weekday_profiles(events: DataFrame) -> DataFrame:
    """Compute each user's `active_days` and `profile` (share of active days per weekday, Monday first)."""
    share_exprs = ", ".join(
        f"count_if(weekday(date) = {day}) / count(*)" for day in _WEEKDAYS
    )
    days_by_user = active_days(events, ["user_id"]).groupBy("user_id")
    return days_by_user.agg(
        expr("CAST(count(*) AS int) AS active_days"),
        expr(f"array({share_exprs}) AS profile"),
    )


def segment_users(events: DataFrame, warehouse: Warehouse, segments: int) -> DataFrame:
    """Cluster profiles with k-means, save the centroids, and return each user's segment and centroid `distance`."""
    assignments = _cluster_profiles(
        materialize(build_weekday_profiles(events)), segments
    )
    mean_exprs = ", ".join(f"avg(profile[{day}])" for day in _WEEKDAYS)
    centroids = assignments.groupBy("segment").agg(
        expr("count(*) AS users"), expr(f"array({mean_exprs}) AS mean_profile")
    )
    table = warehouse.table(SEGMENT_PROFILES)
    table.overwrite(centroids)
    squared_distance = " + ".join(
        f"pow(profile[{day}] - mean_profile[{day}], 2)" for day in _WEEKDAYS
    )
    # Safe to broadcast: the table has only one row per segment.
    return assignments.join(broadcast(table.read()), "segment").selectExpr(
        "user_id", "active_days", "segment", f"sqrt({squared_distance}) AS distance"
    )


def _cluster_profiles(profiles: DataFrame, segments: int) -> DataFrame:
    """Add `segment` from the best of several k-means runs, since one run may converge to a poor local optimum."""
    if len(profiles.select("profile").distinct().take(2)) < 2:
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    models = [
        KMeans(predictionCol="segment", k=segments, tol=0.005, seed=seed).fit(
            features_df
        )
        for seed in _SEEDS
    ]
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )


def user_activity_segments(
    spark: SparkSession, sf_dir: str, segments: int = 5
) -> DataFrame:
    """Return each user's weekday activity segment and distance to its centroid."""
    return segment_users(
        Sources(spark, sf_dir).events(), Warehouse.temporary(spark), segments
    )
