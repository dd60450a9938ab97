"""Threshold-based mapping of scores to labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import when


def classify(score: Column, thresholds: Mapping[str, float], default: str) -> Column:
    """Return the label with the highest threshold that `score` strictly exceeds, or `default` if there is none.

    A null score yields a null label.
    """
    label = when(score.isNull(), None)
    for name in sorted(thresholds, key=thresholds.get, reverse=True):
        label = label.when(score > thresholds[name], name)
    return label.otherwise(default)
