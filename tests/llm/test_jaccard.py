"""Tests for the Jaccard join and its connected components against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from rostrum.llm import components, jaccard, shingles
from rostrum.llm.jaccard import JaccardJoin
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, count_joined_rows, settings


def shingle_set(text, n):
    tokens = (text or "").encode().lower().split()
    return (
        {
            tuple(tokens[start : start + n])
            for start in range(max(len(tokens) - n + 1, 1))
        }
        if tokens
        else set()
    )


def brute_force_similar_pairs(texts, n, threshold):
    sets = [shingle_set(text, n) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def brute_force_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node.update(
                dict.fromkeys(
                    merged := component_by_node[a] | component_by_node[b], merged
                )
            )
    return {node: min(component_by_node[node]) for node in nodes}


def make_near_duplicate_clusters(seed):
    """Generate clusters of edited, shortened and duplicated texts.

    Many pairs are near the similarity threshold. Some clusters form chains, and some share a footer.
    """
    rng = random.Random(seed)
    texts = []
    for cluster_id, size in enumerate([110, 30, 30, *[4] * 30]):
        members = [
            words(
                rng.choice([3, 9, 30, 60, 200]) if cluster_id else 80,
                f"{seed} {cluster_id}",
            )
        ]
        for _ in range(size):
            edited = list(rng.choice(members if cluster_id % 2 else members[:1]))
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(edited) + 1)
                edited[pos : pos + rng.randint(0, 2)] = words(
                    rng.randint(0, 2), rng.random()
                )
            members.append(edited)
        texts += [
            " ".join(member + words(25, "footer") * (cluster_id % 3 == 1))
            for member in members
        ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "n, threshold", [(4, Fraction(85, 100)), (5, Fraction(4, 5)), (1, Fraction(1, 2))]
)
def test_components_and_link_counts_match_brute_force(spark, monkeypatch, n, threshold):
    monkeypatch.setattr(jaccard, "TEXTS_PER_CELL", 16)
    texts = make_near_duplicate_clusters(n)
    edges = brute_force_similar_pairs(texts, n, threshold)
    component_ids = brute_force_components(range(len(texts)), edges)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        join = JaccardJoin(documents(spark, texts), n, float(threshold))
        assert_rows(
            join.components(),
            [
                (i, len(shingle_set(text, n)), component_ids[i])
                for i, text in enumerate(texts)
            ],
        )
    degrees = Counter(node for edge in edges for node in edge)
    assert_rows(join.link_counts(), [(i, degrees[i]) for i in range(len(texts))])


def test_pairs_and_classes_cover_all_similar_pairs(spark):
    texts = make_near_duplicate_clusters(0)
    join = JaccardJoin(documents(spark, texts))
    representatives = dict(join.classes().collect())
    assert all(
        texts[doc_id] == texts[representative]
        for doc_id, representative in representatives.items()
    )
    expected = {
        frozenset((representatives[a], representatives[b]))
        for a, b in brute_force_similar_pairs(texts, 5, Fraction(4, 5))
    }
    actual = Counter(frozenset(pair[:2]) for pair in join.pairs().collect())
    assert actual == Counter(pair for pair in expected if len(pair) == 2)


def test_threshold_is_exact_and_normalization_is_ascii_only(spark):
    tokens = [f"w{i}" for i in range(23)]
    texts = [" ".join(tokens), "\x0b".join(tokens[:20]).upper(), " ".join(tokens[4:])]
    texts += ["É a", "é a", "é\u00a0a", "é\tA "]
    expected = [
        (0, 20, 0),
        (1, 17, 0),
        (2, 16, 2),
        (3, 1, 3),
        (4, 1, 4),
        (5, 1, 5),
        (6, 1, 4),
    ]
    assert_rows(JaccardJoin(documents(spark, texts), 4, 0.85).components(), expected)


def test_edge_case_rows_deduplicate_to_one_row_per_component(spark):
    long_text = generate_prose(80_000, 0)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (3, "a"),
        (None, "A"),
        (None, "alone"),
        (31, long_text),
        (30, long_text + " more"),
    ]
    join = JaccardJoin(with_conflicting_columns(documents(spark, rows)))
    component_ids = [*range(len(EDGE_CASE_TEXTS)), 20, 3, 3, None, 30, 30]
    assert_rows(
        join.components(),
        [
            (i, len(shingle_set(text, 5)), component_id)
            for (i, text), component_id in zip(rows, component_ids)
        ],
    )
    deduplicated_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (None, "alone"),
        (30, long_text + " more"),
    ]
    assert_rows(
        join.survivors().select("doc_id", "text", "node"),
        [(*row, "mine") for row in deduplicated_rows],
    )


def test_empty_input_returns_empty_results(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.components().count() == join.survivors().count() == 0


def test_prefix_extends_over_rare_shingles_and_excludes_frequent_ones():
    rare_shingles = np.arange(100)
    frequent_tail = (
        np.where(rare_shingles >= 23, 20 << shingles.HASH_BITS, 0) + rare_shingles
    )
    lengths = shingles.prefix_lengths(
        np.concatenate([rare_shingles, frequent_tail]),
        np.array([0, 100, 200]),
        Fraction(4, 5),
    )
    assert lengths.tolist() == [20 + shingles.MAX_MATCHES, 23]


def test_large_near_duplicate_cluster_verifies_about_one_pair_per_document(
    spark, monkeypatch
):
    original = words(300, 0)
    texts = [
        " ".join([*original[:pos], f"edit{pos}", *original[pos + 1 :]])
        for pos in range(300)
    ]
    candidate_counts = []
    original_verify = JaccardJoin._verify

    def verify_spy(join, candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_verify(join, candidates_df)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    assert {
        row.component_id
        for row in JaccardJoin(documents(spark, texts)).components().collect()
    } == {0}
    assert sum(candidate_counts) < 2 * len(texts)


def make_long_variants(n_texts, edit_rate_range):
    """Generate variants of one long text, each with a random fraction of its words replaced."""
    rng, original = random.Random(0), words(3_000, 0)
    rates = (rng.uniform(*edit_rate_range) for _ in range(n_texts))
    return [
        " ".join(
            str(rng.random()) if rng.random() < rate else word for word in original
        )
        for rate in rates
    ]


def joined_rows_per_posting(spark, join):
    candidates_df = join._all_candidates(
        spark.createDataFrame([], "node bigint, root bigint")
    )
    # Disable AQE, which would prune joins and their row-count metrics from a plan whose result is empty.
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        return count_joined_rows(candidates_df) / join._postings.count()


def test_shared_passage_missed_by_sketch_does_not_cause_join_explosion(spark):
    texts = [" ".join(words(2_000, seed) + words(700, "passage")) for seed in range(80)]
    assert (
        joined_rows_per_posting(
            spark, JaccardJoin(documents(spark, texts), sketch_bits=4)
        )
        <= 2
    )


def test_long_near_duplicates_have_bounded_join_fanout_and_full_recall(spark):
    texts = make_long_variants(60, (0.002, 0.025))
    join = JaccardJoin(documents(spark, texts), 4, 0.85, sketch_bits=4)
    assert joined_rows_per_posting(spark, join) < 5
    edges = brute_force_similar_pairs(texts, 4, Fraction(85, 100))
    assert (
        sorted(tuple(sorted(pair[:2])) for pair in join.pairs().collect())
        == edges
        != []
    )
    assert_rows(
        join.components().drop("n_shingles"),
        brute_force_components(range(len(texts)), edges).items(),
    )


def test_connected_components_handles_chain_and_star_graphs_across_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_SHARD", 100)
    nodes = random.Random(0).sample(range(10_000), 700)
    edges = [
        *zip(nodes[:300], nodes[1:301]),
        *((20_000, node) for node in nodes[400:]),
        (5, 5),
    ]
    roots_df, _ = components.connected_components(
        spark.createDataFrame(edges, "node bigint, other bigint"), len(edges)
    )
    expected_roots = brute_force_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows(
        roots_df,
        [(node, root) for node, root in expected_roots.items() if node != root],
    )
