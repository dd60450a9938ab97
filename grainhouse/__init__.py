"""Dimensional and fact modelling on Spark: from raw records to compact warehouse tables."""

from grainhouse.operators.constraints import ConstraintViolation
from grainhouse.sources.raw import Sources
from grainhouse.sources.specs import TableSpec
from grainhouse.sources.tables import Table, Warehouse

__all__ = ["ConstraintViolation", "Sources", "Table", "TableSpec", "Warehouse"]
