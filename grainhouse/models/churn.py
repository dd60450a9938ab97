"""Predict churn for recently active users."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, explode, lit

from grainhouse.models.fitting import fit_logistic_regression, save_model
from grainhouse.operators.datelists import active_days, build_datelists
from grainhouse.sources.raw import Sources
from grainhouse.sources.scratch import materialize
from grainhouse.sources.tables import Warehouse

RECENT_DAYS = 28
HORIZON_DAYS = 14

# Features derive from `ages`: days from each of a user's active dates to the cutoff, most recent first.
# `rate` is the smoothed fraction of days active between the user's first and last active dates.
_FEATURES = {
    "idle_days": "log1p(ages[0])",
    "visits_missed": "log1p(ages[0] * rate)",
    "rate": "log(rate)",
    "tenure": "log1p(element_at(ages, -1))",
    "days_ever": "log(size(ages))",
    **{
        f"days_of_{days}": f"log1p(size(filter(ages, age -> age < {days})))"
        for days in (7, 14, RECENT_DAYS)
    },
}


def build_churn_examples(datelists: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build point-in-time features and a churn `label` for each recently active user at each cutoff."""
    return (
        datelists.withColumn("cutoff", explode(lit(list(cutoffs))))
        .selectExpr(
            "user_id", "transform(dates, day -> datediff(cutoff, day)) AS all_ages"
        )
        .selectExpr(
            "user_id",
            "filter(all_ages, age -> age >= 0) AS ages",
            f"NOT exists(all_ages, age -> age BETWEEN -{HORIZON_DAYS} AND -1) AS label",
        )
        .filter(f"get(ages, 0) < {RECENT_DAYS}")
        .selectExpr("*", "size(ages) / (element_at(ages, -1) - ages[0] + 7) AS rate")
        .selectExpr(
            "user_id",
            "label",
            *(f"{expression} AS {name}" for name, expression in _FEATURES.items()),
        )
    )


def predict_churn(events: DataFrame, warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Train on earlier weekly cutoffs, save the model, and score users as of `cutoff`.

    Training uses the latest cutoff whose labels are known by `cutoff`, plus every earlier weekly
    cutoff with at least four weeks of event history.
    """
    datelists = materialize(
        build_datelists(active_days(events, ["user_id"]), ["user_id"], "dates")
    )
    train_end = cutoff - timedelta(days=HORIZON_DAYS)
    history_days = (
        train_end - (datelists.agg(F.min(array_min("dates"))).first()[0] or train_end)
    ).days + 1
    train_cutoffs = [
        train_end - timedelta(days=offset)
        for offset in range(0, max(history_days - RECENT_DAYS, 0) + 1, 7)
    ]
    model = fit_logistic_regression(
        build_churn_examples(datelists, train_cutoffs), list(_FEATURES)
    )
    save_model(model, warehouse, "user_churn")
    predictions = model.transform(build_churn_examples(datelists, [cutoff]))
    return predictions.selectExpr(
        "user_id", "label AS churned", "prediction AS churn_probability"
    )


def user_churn_model(
    spark: SparkSession, sf_dir: str, cutoff: date = date(2023, 2, 19)
) -> DataFrame:
    """Return the churn probability and actual outcome for users active in the four weeks up to `cutoff`.

    A user has churned if they have no activity in the two weeks after `cutoff`.
    """
    return predict_churn(
        Sources(spark, sf_dir).events(), Warehouse.temporary(spark), cutoff
    )
