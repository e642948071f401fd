"""Compare the iterative graph jobs with plain Python implementations on seeded random graphs."""

import random
from itertools import zip_longest

import numpy as np
import pytest

from rostrum.operators import graph
from rostrum.operators.links import compute_click_depths
from rostrum.sources.workspace import get_scratch_folder
from tests.support import assert_rows, timestamp_at, table

EDGES_SCHEMA = "node int, target int"
STARTS_SCHEMA = "source int, node int"


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records one entry per DataFrame materialized by a graph job."""
    calls = []
    original_materialize = graph.materialize_counting
    monkeypatch.setattr(
        graph,
        "materialize_counting",
        lambda *args: calls.append(1) or original_materialize(*args),
    )
    return calls


@pytest.fixture
def pointers():
    """Return a successor map with a 1,000-node chain plus short random chains and cycles."""
    rng = random.Random(1)
    random_edges = {node: rng.randrange(2_000, 2_215) for node in range(2_000, 2_200)}
    return (
        {node: node + 1 for node in range(1_000)}
        | random_edges
        | {3_000: 3_000, 3_001: 3_002, 3_002: 3_001}
    )


def path_from(node, pointers):
    path = {}
    while node is not None and node not in path:
        path[node] = len(path)
        node = pointers.get(node)
    return list(path)


def test_resolves_chain_ends_in_few_passes(spark, pointers, passes):
    paths = [path_from(node, pointers) for node in pointers]
    expected = [
        (
            (path[0], None, None)
            if path[-1] in pointers
            else (path[0], path[-1], len(path) - 1)
        )
        for path in paths
    ]
    assert_rows(
        graph.resolve_chain_ends(
            spark.createDataFrame(list(pointers.items()), EDGES_SCHEMA)
        ),
        expected,
    )
    assert len(passes) < 15


def test_traversal_stops_at_chain_end_or_cycle(spark, pointers, passes):
    starts = list(enumerate([0, 0, 990, 2_001, 2_050, 3_000, 3_001, 9_999]))
    expected = [
        (source, node, i)
        for source, start in starts
        for i, node in enumerate(path_from(start, pointers))
    ]
    paths_df = graph.traverse_chains(
        spark.createDataFrame(starts, STARTS_SCHEMA),
        spark.createDataFrame(list(pointers.items()), EDGES_SCHEMA),
    )
    assert_rows(paths_df, expected)
    assert len(passes) < 25


def test_shortcuts_reduce_passes_and_preserve_distances(spark, passes):
    rng = random.Random(2)
    chains = [(node, node + 1) for node in range(400)]
    edges = (
        chains
        + [(rng.randrange(60), rng.randrange(60)) for _ in range(40)]
        + [(500, 0)]
    )
    starts = [(7, 0), (3, 0), (5, 30), (1, 45), (9, 600)]
    nearest = {}
    queue = [(source, node, 0) for source, node in sorted(starts)]
    for source, node, distance in queue:
        if node not in nearest:
            nearest[node] = source, node, distance
            queue.extend(
                (source, target, distance + 1)
                for origin, target in edges
                if origin == node
            )

    input_dfs = (
        spark.createDataFrame(*data)
        for data in (
            (starts, STARTS_SCHEMA),
            (edges, EDGES_SCHEMA),
            (chains, EDGES_SCHEMA),
        )
    )
    assert_rows(graph.find_nearest_sources(*input_dfs), nearest.values())
    assert len(passes) < 40


@pytest.mark.parametrize(
    "name_of", [str, lambda number: "x" * number], ids=["numbered", "named"]
)
def test_long_archives_without_next_links_take_few_passes(spark, passes, name_of):
    urls = ["http://a/0", *(f"http://a/{name_of(number)}" for number in range(1, 120))]
    pages = (
        {
            "fetch_id": number,
            "url": url,
            "fetched_at": timestamp_at(),
            "status": 200,
            "html": f"<a href=/0></a><a href={next_url}>",
        }
        for number, (url, next_url) in enumerate(zip_longest(urls, urls[1:]))
    )
    sites_df = table(
        spark,
        "crawl_sites",
        {"site_id": 1, "prefix": "http://a/", "first_page": 0, "suffix": ""},
    )
    depths_df = compute_click_depths(sites_df, table(spark, "fetched_pages", *pages))
    assert_rows(depths_df, [(url, depth, 1) for depth, url in enumerate(urls)])
    assert len(passes) < 20


def test_path_without_shortcuts_bounds_plan_size_and_cleans_up_intermediates(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "ADDITIONS_PER_FOLD", 2)
    scan_counts = []
    original_materialize = graph.materialize_counting

    def count_scans(df):
        scan_counts.append(
            df._jdf.queryExecution().optimizedPlan().collectLeaves().size()
        )
        return original_materialize(df)

    monkeypatch.setattr(graph, "materialize_counting", count_scans)
    scratch = get_scratch_folder(spark).parent
    n_initial_entries = len(scratch.children())
    edges_df = spark.createDataFrame(
        [(node, node + 1) for node in range(12)], EDGES_SCHEMA
    )
    nearest_df = graph.find_nearest_sources(
        spark.createDataFrame([(1, 0)], STARTS_SCHEMA), edges_df, edges_df.limit(0)
    )
    assert_rows(nearest_df, [(1, node, node) for node in range(13)])
    assert (
        max(scan_counts[6:]) <= max(scan_counts[:6])
        and len(scratch.children()) == n_initial_entries + 1
    )


def test_page_rank_converges_to_fixed_point(spark):
    edges = [
        (0, 1, 1),
        (0, 2, 9),
        (1, 0, 1),
        (1, 2, 5),
        (3, 0, 2),
        (0, 99, 50),
        (99, 1, 50),
    ]
    transition_matrix = np.array(
        [
            [0, 0.1, 0.9, 0, 0],
            [1 / 6, 0, 5 / 6, 0, 0],
            [0.2] * 5,
            [1, 0, 0, 0, 0],
            [0.2] * 5,
        ]
    )
    nodes_df = spark.range(5).selectExpr("int(id) AS node")
    ranks_df = graph.page_rank(
        nodes_df, spark.createDataFrame(edges, f"{EDGES_SCHEMA}, weight bigint")
    )
    scores = np.array([score for _, score in sorted(ranks_df.collect())])
    assert scores.sum() == pytest.approx(1)
    assert scores == pytest.approx(
        0.15 / 5 + 0.85 * scores @ transition_matrix, abs=1e-11
    )


@pytest.mark.parametrize("n_nodes", [0, 4])
def test_page_rank_without_edges_is_uniform(spark, n_nodes):
    nodes_df = spark.range(n_nodes).selectExpr("int(id) AS node")
    ranks_df = graph.page_rank(
        nodes_df, spark.createDataFrame([], f"{EDGES_SCHEMA}, weight bigint")
    )
    assert_rows(ranks_df, [(node, 1 / n_nodes) for node in range(n_nodes)])
