"""Fit, save and load the linear models used for forecasting."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from grainhouse.sources.scratch import materialize
from grainhouse.sources.tables import Warehouse

_L2_PENALTY = 0.01


def fit_logistic_regression(
    examples: DataFrame, feature_cols: Sequence[str]
) -> PipelineModel:
    """Fit a logistic regression on the boolean `label`. The model's `prediction` is a probability."""
    return _fit_glm(examples, feature_cols, "binomial", prior_labels=[0.0, 1.0])


def fit_linear_regression(
    examples: DataFrame, feature_cols: Sequence[str]
) -> PipelineModel:
    """Fit a linear regression on a zero-centred `label`."""
    return _fit_glm(examples, feature_cols, "gaussian", prior_labels=[-1.0, 1.0])


def save_model(model: PipelineModel, warehouse: Warehouse, name: str) -> None:
    """Save a fitted model, overwriting any existing model with the same name."""
    model.write().overwrite().save(str(warehouse.root / "_models" / name))


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the model saved under `name`."""
    return PipelineModel.load(str(warehouse.root / "_models" / name))


def _fit_glm(
    examples: DataFrame,
    feature_cols: Sequence[str],
    family: str,
    prior_labels: Sequence[float],
) -> PipelineModel:
    # Two pseudo-examples with all-zero features act as a weak prior, so empty or single-label data can be fitted.
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        explode(lit(prior_labels)).alias("label"),
        *(lit(0.0).alias(name) for name in feature_cols),
    )
    observed = examples.selectExpr(
        *(f"CAST({column} AS double)" for column in prior.columns)
    )
    regression = GeneralizedLinearRegression(
        family=family, regParam=_L2_PENALTY, tol=1e-4
    )
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        regression,
    ]
    return Pipeline(stages=stages).fit(materialize(observed.union(prior)))
