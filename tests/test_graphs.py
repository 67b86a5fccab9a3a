"""Tests comparing connected components and PageRank with reference implementations."""

import collections
import itertools
import random
from pathlib import Path

import numpy as np
import pytest

from storetide.operators.graphs import connected_components, pagerank
from storetide.plans.network import store_flow_rank
from storetide.session import materialize, get_shared_folder
from tests.support import (
    run_duckdb_query,
    list_parquet_files,
    collect_sorted_rows,
    watched_stages,
)


def reference_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


def reference_pagerank(nodes, edges, damping=0.85):
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = damping * weights / weights.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transition_matrix, 512)[0]))


@pytest.fixture(params=[3, 10_000])
def edges_per_batch(spark, request):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", request.param)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.usefixtures("edges_per_batch")
def test_connected_components_handles_chain_star_and_edge_case_names(frame):
    rng = random.Random(1)
    edges = [
        *((f"chain{i}", f"chain{i + 1}") for i in range(150)),
        *(("hub", f"leaf{i}") for i in range(80)),
        *((str(rng.randrange(90)), str(rng.randrange(90))) for _ in range(60)),
        *(
            ("", "é"),
            ("nan", "None"),
            ("a\x00b", "c"),
            ("a\x00c", "d"),
            ("alone", "alone"),
        ),
    ]
    rng.shuffle(edges)
    components_df = connected_components(frame("a string, b string", edges))
    assert collect_sorted_rows(components_df) == reference_connected_components(edges)


def test_pagerank_converges_and_cleans_up_intermediate_files(spark, frame):
    nodes, rng = list("abcdefgh"), random.Random(2)
    edges = [
        (rng.choice("abcdef"), rng.choice("abcdefg"), rng.randint(1, 9))
        for _ in range(16)
    ]
    graph = (
        frame("node string", [(node,) for node in nodes]),
        frame("source string, target string, weight bigint", edges),
    )
    shared_dir = Path(get_shared_folder(spark))
    files_before = list_parquet_files(shared_dir)
    scores_df = pagerank(*graph)
    assert dict(scores_df.collect()) == pytest.approx(
        reference_pagerank(nodes, edges), rel=1e-9
    )
    assert len(list_parquet_files(shared_dir) - files_before) == len(
        scores_df.inputFiles()
    )


def test_pagerank_does_not_collect_edges_to_driver(spark, frame):
    nodes = [f"store{i}" for i in range(300)]
    edges = [(*pair, 1) for pair in itertools.permutations(nodes, 2)]
    graph = (
        frame("node string", [(node,) for node in nodes]),
        frame("source string, target string, weight bigint", edges),
    )
    materialized_graph = [materialize(df) for df in graph]
    with watched_stages(spark) as stages:
        scores_df = pagerank(*materialized_graph)
    assert dict(scores_df.collect()) == pytest.approx(
        dict.fromkeys(nodes, 1 / len(nodes))
    )
    assert max(stage.resultSize() for stage in stages) < len(edges)


@pytest.mark.parametrize("tables", ["medium_data", "odd_data"])
def test_store_flow_rank_matches_reference_pagerank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    transitions = run_duckdb_query(
        data_dir,
        "SELECT lag(store) OVER (PARTITION BY mac ORDER BY first_seen, store), store "
        "FROM device_visits WHERE first_seen IS NOT NULL",
    )
    stores = sorted({store for _, store in transitions})
    edges = [
        (prev_store, store, 1)
        for prev_store, store in transitions
        if prev_store not in (None, store)
    ]
    inflow = collections.Counter(store for _, store, _ in edges)

    ranked_rows = store_flow_rank(spark, data_dir).collect()
    scores = {row.store: row.score for row in ranked_rows}
    assert scores == pytest.approx(reference_pagerank(stores, edges), rel=1e-9)
    assert all(row.inflow == inflow[row.store] for row in ranked_rows)
