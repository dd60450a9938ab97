"""Run independent loads concurrently so that small stages do not leave cores idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, loads: Sequence[Callable[[], object]]
) -> None:
    """Run `loads` concurrently in the caller's job group.

    Waits for all loads to finish, then re-raises the first failure in submission order, if any.
    """
    with ThreadPoolExecutor(max(len(loads), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(load)) for load in loads
        ]
    for future in futures:
        future.result()
