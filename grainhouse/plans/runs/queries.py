"""End-to-end runs of the pipeline entry points in the warehouse at `output_dir` (temporary by default)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from grainhouse.functions.dates import ONE_DAY
from grainhouse.plans.runs import reports
from grainhouse.plans.runs.progress import Run
from grainhouse.plans.runs.standard_reports import build_standard_reports
from grainhouse.sources.raw import Sources
from grainhouse.sources.tables import Warehouse
