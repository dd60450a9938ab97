"""Discovery and lookup of the library's queries by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from grainhouse.models import (
    actor_ratings,
    churn,
    crawlers,
    home_wins,
    host_hits,
    segments,
)
from grainhouse.plans.actors import queries as actors
from grainhouse.plans.games import queries as games
from grainhouse.plans.graph import queries as graph
from grainhouse.plans.quality import queries as quality
from grainhouse.plans.runs import queries as runs
from grainhouse.plans.traffic import estimates, reports
from grainhouse.plans.traffic import queries as traffic
from grainhouse.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

_BATCH_MODULES = (actors, games, graph, traffic, reports, estimates, quality, runs)
_MODEL_MODULES = (actor_ratings, churn, crawlers, home_wins, host_hits, segments)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `module` whose first parameters are `spark` and `sf_dir`."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "sf_dir"]
    }


def get_all_queries() -> dict[str, Query]:
    """Return all batch, streaming and model queries, keyed by name."""
    modules = (*_BATCH_MODULES, streams, *_MODEL_MODULES)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }
