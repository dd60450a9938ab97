"""Test each query against its reference SQL, where available, on sample, edge-case and empty sources."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from grainhouse.catalog import get_all_queries
from grainhouse.plans.actors import sql as actors
from grainhouse.plans.games import sql as games
from grainhouse.plans.graph import sql as graph
from grainhouse.plans.quality import sql as quality
from grainhouse.plans.runs import sql as runs
from grainhouse.plans.traffic import sql as traffic
from grainhouse.streaming import sql as streaming
from tests.comparing import assert_matches_sql, get_physical_plan

QUERIES = get_all_queries()

STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (actors, games, graph, traffic, quality, runs, streaming)
    for name in QUERIES
    if hasattr(module, name.upper())
}

NON_SCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(spark, sample_sources, odd_sources, empty_sources, name):
    source_dirs = [sample_sources, odd_sources, empty_sources]
    with ThreadPoolExecutor() as pool:
        result_dfs = list(pool.map(partial(QUERIES[name], spark), source_dirs))
    for source_dir, result_df in zip(source_dirs, result_dfs, strict=True):
        assert_matches_sql(result_df, STATEMENTS[name], source_dir)
    assert not [
        operator
        for operator in NON_SCALABLE_OPERATORS
        if operator in get_physical_plan(result_dfs[0])
    ]


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
def test_query_without_sql_returns_no_rows_for_empty_sources(
    spark, empty_sources, name
):
    assert QUERIES[name](spark, empty_sources).collect() == []
