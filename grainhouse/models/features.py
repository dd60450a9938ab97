"""Window features computed from an entity's history."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

# Clamp times to this many half-lives on either side of 0 to keep all weights finite.
_MAX_HALF_LIVES = 400


def exponentially_weighted_mean(
    value_col: str, entity_col: str, half_life: float, prior_weight: float
) -> Column:
    """Return the exponentially weighted mean of `value_col` over an entity's strictly earlier rows.

    Each row needs a `time` that is unique within the entity and near 0 at the present, and a `weight`,
    such as the number of games summed in `value_col`. The mean shrinks towards 0 when the total weight
    of earlier rows is small relative to `prior_weight`.
    """
    history_window = (
        Window.partitionBy(entity_col)
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    recency = expr(
        f"pow(2, greatest(-{_MAX_HALF_LIVES}, least({_MAX_HALF_LIVES}, time / {half_life}D)))"
    )
    weighted_sum, total_weight = (
        zeroifnull(F.sum(col(column) * recency).over(history_window))
        for column in (value_col, "weight")
    )
    return weighted_sum / (total_weight + prior_weight * recency)
