"""SparkSession builders for the CLI and tests.

The library itself uses whichever session it is given and never modifies its configuration.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# On small datasets, fixed overhead dominates: task scheduling, memory pages, codegen and file listing jobs.
_LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.driver.memory": "4g",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session on `master`, defaulting to the cluster configured by spark-submit."""
    builder = SparkSession.builder.appName("grainhouse").config(
        map=dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def build_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session that is tuned for small datasets and logs only errors."""
    spark = build_session(f"local[{cores}]", {**_LOCAL_SETTINGS, **(settings or {})})
    spark.sparkContext.setLogLevel("ERROR")
    return spark
