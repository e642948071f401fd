"""Tests that minimum-bin-slack packing assigns each chunk once, without gaps, using a near-minimal sequence count."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from math import ceil

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rostrum.llm import jobs, packing
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    pack_token_ids,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def validate_and_count_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = [*reference_token_ids(text), 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), zlib.crc32(
                pack_token_ids(chunk)
            )


@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=4),
    st.integers(0, 70),
)
def test_subset_sum_matches_brute_force_optimum(length_counts, capacity):
    selected = packing.solve_subset_sum(length_counts, capacity)
    candidates = product(
        *(
            range(0, length * count + 1, length)
            for length, count in length_counts.items()
        )
    )
    assert sum(selected.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )
    assert selected <= Counter(length_counts)


def test_finds_perfect_packing_where_best_fit_decreasing_is_suboptimal():
    plan = list(
        packing.plan_packing_patterns({51: 600, 27: 600, 26: 600, 23: 1200}, 100)
    )
    assert sum(repeats for _, repeats in plan) == 900


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, 0, 37 if doc_id % 3 else rng.randint(1, 128)) for doc_id in range(3000)
    ]
    chunks_df = spark.createDataFrame(rows, PIECES_SCHEMA)
    packed_rows = packing.pack_chunks(chunks_df, 128).collect()
    assert sorted(row[:3] for row in packed_rows) == rows
    # Lower bound from Fekete and Schepers (2001): these weights sum to at most 1 in any sequence.
    lower_bound = sum(
        length / 128 if length % 32 == 0 else length // 32 / 3 for _, _, length in rows
    )
    assert (
        lower_bound
        <= validate_and_count_sequences(packed_rows, 128)
        <= 1.02 * lower_bound
    )
    assert_rows(packing.pack_chunks(chunks_df.repartition(5), 128), packed_rows)


def test_pack_chunks_handles_edge_case_rows(spark):
    rows = [
        (1, 0, 6),
        (1, 0, 6),
        (None, None, 4),
        (2, 0, 4),
        (3, 0, None),
        (4, 0, 0),
        (5, 0, -1),
    ]
    packed_rows = packing.pack_chunks(
        with_conflicting_columns(spark.createDataFrame(rows, PIECES_SCHEMA)), 10
    ).collect()
    assert Counter(row[:3] for row in packed_rows) == Counter(rows) and {
        row["rank"] for row in packed_rows
    } == {"mine"}
    assert {row.doc_id for row in packed_rows if row.sequence_id is None} == {3, 4, 5}
    assert (
        validate_and_count_sequences(
            [row for row in packed_rows if row.sequence_id is not None], 10
        )
        == 2
    )
    assert packing.pack_chunks(spark.createDataFrame([], PIECES_SCHEMA)).count() == 0
    with pytest.raises(ValueError, match="longer than 10"):
        packing.pack_chunks(spark.createDataFrame([(1, 0, 11)], PIECES_SCHEMA), 10)


def test_assembled_sequences_contain_chunk_token_ids(spark):
    rows = [
        (1, pack_token_ids(range(10, 23))),
        (2, pack_token_ids([1, 2, 3])),
        (3, b""),
        (4, None),
    ]
    chunks_df = packing.split_into_chunks(
        spark.createDataFrame(rows, "doc_id bigint, ids binary"), 8
    )
    assert_rows(
        packing.assemble_sequences(packing.pack_chunks(chunks_df, 8)),
        [
            (0, [1], [0], pack_token_ids(range(10, 18))),
            (1, [1, 2], [0, 5], pack_token_ids([18, 19, 20, 21, 22, 1, 2, 3])),
        ],
    )


def test_edge_case_and_long_texts_are_split_only_at_capacity(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a " * 63),
        (3, "a"),
        (50, "a " * 64),
        (51, generate_prose(100_000, 0)),
    ]
    packed_rows = jobs.pack_texts(
        with_conflicting_columns(documents(spark, rows)), capacity=64
    ).collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(expected_pieces(rows, 64))
    validate_and_count_sequences(packed_rows, 64)


def test_sample_data_packs_within_one_sequence_of_lower_bound(spark, sample_dir):
    docs = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    packed_rows = jobs.pack_documents(spark, sample_dir).collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        expected_pieces(docs, 2048)
    )
    assert (
        validate_and_count_sequences(packed_rows, 2048)
        <= ceil(sum(row.length for row in packed_rows) / 2048) + 1
    )
