"""Test histogram-based top-k selection against a full sort of all scores."""

import random

import pytest

from rostrum.llm import top_k
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k, skip_own_id=True):
    def filter_valid_rows(rows):
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if None not in (vec_id, vector) and None not in vector
        ]

    for query_id, query in filter_valid_rows(queries):
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in filter_valid_rows(candidates)
            if vec_id != query_id or not skip_own_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )


@pytest.mark.parametrize("magnitude", [1, 60, 2**28])
def test_ranking_is_exact_across_blocks_with_duplicate_vectors(
    spark, monkeypatch, magnitude
):
    monkeypatch.setattr(top_k, "QUERIES_PER_BLOCK", 16)
    monkeypatch.setattr(top_k, "CANDIDATES_PER_BLOCK", 100)
    rng = random.Random(magnitude)
    rows = [
        (
            i,
            [
                rng.randint(-magnitude, magnitude) if i % 3 else magnitude
                for _ in range(6)
            ],
        )
        for i in range(-9, 300)
    ]
    result = top_k.top_k(
        spark.createDataFrame(rows[::10], VECTORS_SCHEMA),
        spark.createDataFrame(rows, VECTORS_SCHEMA),
        7,
    )
    assert_rows(result, brute_force_top_k(rows[::10], rows, 7))


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_handles_edge_case_rows_and_fewer_candidates_than_k(spark, skip_own_id):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [-3, 1, 9]),
        (3, []),
        (4, [0, 0]),
        (5, None),
        (6, [1, None]),
        (None, [5, 5]),
    ]
    vectors = with_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    assert_rows(
        top_k.top_k(vectors, vectors, 20, skip_own_id),
        brute_force_top_k(rows, rows, 20, skip_own_id),
    )


def test_empty_input_or_only_self_match_returns_no_rows(spark):
    single_row_df = spark.createDataFrame([(1, [1])], VECTORS_SCHEMA)
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    assert [
        top_k.top_k(*inputs, 3).count()
        for inputs in (
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        )
    ] == [0, 0, 0]


def test_rejects_vectors_whose_scores_could_overflow(spark):
    overflow_df = spark.createDataFrame([(1, [2**40]), (2, [2**40])], VECTORS_SCHEMA)
    with pytest.raises(ValueError, match="64-bit"):
        top_k.top_k(overflow_df, overflow_df, 1)


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.001, 0.0],),
        ([1.0, None],),
        ([float("nan")],),
        ([float("-inf")],),
        (None,),
        ([],),
    ]
    result = spark.createDataFrame(rows, "embedding array<float>").select(
        top_k.quantize("embedding")
    )
    assert_rows(result, [([32, -1, 0],), (None,), (None,), (None,), (None,), ([],)])
