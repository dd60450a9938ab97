"""Forecast each active actor's mean rating for the next year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count, expr, log, row_number

from grainhouse.models.features import exponentially_weighted_mean
from grainhouse.models.fitting import fit_linear_regression, save_model
from grainhouse.operators.constraints import drop_null_rows
from grainhouse.plans.actors.loads import quality_class, read_credits
from grainhouse.sources.raw import Sources
from grainhouse.sources.scratch import materialize
from grainhouse.sources.tables import Warehouse

# Midpoint of the rating scale, used as the default prediction when there are no earlier ratings.
_NEUTRAL_RATING = 5.5

# Half-life in years per feature. Each is a weighted mean of the actor's past deviations from the overall mean.
_HALF_LIVES = {"form": 1.5, "standing": 6, "career": 50}
_PRIOR_CREDITS = 2


def build_rating_examples(
    yearly_ratings: DataFrame, overall_mean: float, present: int
) -> DataFrame:
    """Add a `label` (deviation from the overall mean) and features from earlier years to each rated actor-year."""
    return (
        yearly_ratings.withColumn("label", col("mean") - overall_mean)
        .withColumns({"lead": expr("label * weight"), "time": col("year") - present})
        .withColumns(
            {
                name: exponentially_weighted_mean(
                    "lead", "actorid", half_life, _PRIOR_CREDITS
                )
                for name, half_life in _HALF_LIVES.items()
            }
        )
        .withColumn(
            "experience",
            log(row_number().over(Window.partitionBy("actorid").orderBy("time"))),
        )
    )


def forecast_ratings(credits: DataFrame, warehouse: Warehouse, year: int) -> DataFrame:
    """Train on the years before `year`, save the model, and predict ratings for `year`."""
    is_training_year = col("year") < year
    yearly_ratings = materialize(
        drop_null_rows(credits, ["rating"])
        .filter(col("year") <= year)
        .groupBy("actorid", "year")
        .agg(avg("rating").alias("mean"), count("*").alias("weight"))
    )
    overall_mean = (
        yearly_ratings.filter(is_training_year)
        .selectExpr("sum(mean * weight) / sum(weight)")
        .first()[0]
    )
    if overall_mean is None:
        overall_mean = _NEUTRAL_RATING

    examples = build_rating_examples(yearly_ratings, overall_mean, year)
    model = fit_linear_regression(
        examples.filter(is_training_year), [*_HALF_LIVES, "experience"]
    )
    save_model(model, warehouse, "actor_rating")
    predicted_rating = col("prediction") + overall_mean
    return model.transform(examples.filter(~is_training_year)).select(
        "actorid",
        col("mean").alias("actual_rating"),
        predicted_rating.alias("predicted_rating"),
        quality_class(predicted_rating).alias("predicted_class"),
    )


def actor_rating_forecast(
    spark: SparkSession, sf_dir: str, year: int = 2021
) -> DataFrame:
    """Return the predicted and actual mean rating of every actor rated in `year`, including new actors."""
    return forecast_ratings(
        read_credits(Sources(spark, sf_dir)), Warehouse.temporary(spark), year
    )
