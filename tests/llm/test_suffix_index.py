"""Test suffix index repeated-span detection against a brute-force sliding window count."""

import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import pytest

from rostrum.llm import jobs, spans, suffix_index
from rostrum.llm.suffix_index import SuffixIndex, with_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows


def find_repeated_spans(texts, length):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    for data in encoded:
        covered = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                covered[start : start + length] = b"\1" * length
        yield [run.span() for run in re.finditer(b"\1+", covered)]


def remove_byte_spans(text, byte_spans):
    remaining = bytearray((text or "").encode())
    for start, stop in reversed(byte_spans):
        del remaining[start:stop]
    return bytes(remaining)


def make_overlapping_texts(length, seed, n_texts=150):
    """Generate texts mixing unique prose, periodic runs and shared passages near the length threshold."""
    rng = random.Random(seed)
    pool = (
        generate_prose(length, "pool")
        + generate_prose(length // 2, "pool", "жи")
        + "".join(rng.choices("ab\0", k=3 * length))
    )

    def make_fragment():
        size = rng.choice([length - 1, length, length + 1, rng.randint(1, 3 * length)])
        start = rng.randrange(len(pool))
        periodic = (f"{rng.random()}"[2 : rng.randint(3, 14)] * size)[
            : size + rng.randint(0, 12)
        ]
        return rng.choice(
            [
                pool[start : start + size],
                periodic,
                generate_prose(size // 5 + 1, rng.random()),
            ]
        )

    texts = [
        "".join(make_fragment() for _ in range(rng.randint(1, 5)))
        for _ in range(n_texts)
    ]
    return texts + rng.choices(texts, k=10)


@pytest.mark.parametrize("length, n_batches", [(32, 1), (50, 7), (200, 4)])
def test_spans_are_exact_for_any_length_and_number_of_batches(spark, length, n_batches):
    texts = make_overlapping_texts(length, length)
    spans_df = with_repeated_spans(
        documents(spark, texts).repartition(8), length, n_batches
    )
    assert_rows(
        spans_df.select("doc_id", "spans"),
        enumerate(find_repeated_spans(texts, length)),
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_frequent_line_falls_back_to_per_window_comparison(spark, monkeypatch):
    monkeypatch.setattr(spans, "MAX_MATCHES_PER_PREFIX", 5)
    line = generate_prose(28, "line")
    texts = [
        generate_prose(30, i % 40) + line + generate_prose(30, -(i % 70))
        for i in range(90)
    ] + make_overlapping_texts(200, 1, 40)
    spans_df = with_repeated_spans(documents(spark, texts), n_batches=2)
    assert_rows(
        spans_df.select("doc_id", "spans"), enumerate(find_repeated_spans(texts, 200))
    )


def test_retried_task_produces_same_segments_regardless_of_row_order(spark):
    texts = [(node, generate_prose(5, node)) for node in range(20)]
    seeds = [
        (node, start, 1, 0, start, None) for node in range(20) for start in range(6)
    ]
    seed_schema = (
        "node bigint, start int, count int, lead int, key bigint, crowded boolean"
    )

    def collect_seed_matches(step):
        texts_df = spark.createDataFrame(
            texts[::step], "node bigint, text string"
        ).coalesce(1)
        return spans._join_seed_matches(
            texts_df, spark.createDataFrame(seeds[::step], seed_schema).coalesce(1)
        ).collect()

    assert collect_seed_matches(1) == collect_seed_matches(-1)


def test_handles_edge_case_and_very_long_texts(spark):
    passage = generate_prose(60, 0, "жи")
    long_text = generate_prose(60_000, 1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "а" + passage + "б"),
        (None, "ѐ" + passage + "в"),
        (20, "x" * 200),
    ]
    rows += [
        (21, "y" * 201),
        (22, "z" * 150_000),
        (23, long_text + long_text[65_400:65_700]),
    ]
    rows += [(24, generate_prose(50, 2)), (24, generate_prose(50, 2))]
    # Matches must not cross document boundaries.
    rows += [
        (30, generate_prose(70, 3)[:150]),
        (31, generate_prose(70, 3)[150:300]),
        (32, generate_prose(70, 3)),
    ]
    spans_df = with_repeated_spans(with_conflicting_columns(documents(spark, rows, 1)))
    result = spans_df.select(
        "doc_id", "spans", spans.bytes_outside("text", "spans"), "node"
    )
    expected_spans = find_repeated_spans([text for _, text in rows], 200)
    expected = [
        (
            i,
            doc_spans,
            None if text is None else remove_byte_spans(text, doc_spans),
            "mine",
        )
        for (i, text), doc_spans in zip(rows, expected_spans)
    ]
    assert_rows(result, expected)


def test_text_outside_drops_characters_partially_covered_by_a_span(spark):
    rows = [("aéxxéb", [(2, 6)]), ("all", [(0, 3)]), ("none", []), (None, [])]
    spans_df = spark.createDataFrame(
        rows, "text string, spans array<struct<start: int, stop: int>>"
    )
    assert_rows(
        spans_df.select(spans.text_outside("text", "spans")),
        [("ab",), ("",), ("none",), (None,)],
    )


def test_empty_input_returns_no_rows(spark):
    assert with_repeated_spans(documents(spark, [])).count() == 0


def test_reopened_index_merges_equal_size_levels_and_increases_shard_count(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(suffix_index, "ENTRIES_PER_SHARD", 60)
    texts = [
        text.ljust(1500, "-")[:1500] for text in make_overlapping_texts(200, 2, 110)
    ]
    level_sizes = []
    for batch_start in range(0, 120, 24):
        index = SuffixIndex(folder)
        index.add(
            documents(spark, list(enumerate(texts))[batch_start : batch_start + 24])
        )
        level_sizes.append([round(level.n_bytes / 37_000) for level in index.levels])
    assert (
        level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
        and index.levels[-1].n_shards >= 32
    )
    assert_rows(
        SuffixIndex(folder).documents().select("doc_id", "spans"),
        enumerate(find_repeated_spans(texts, 200)),
    )
    with pytest.raises(ValueError, match="min_length=200"):
        SuffixIndex(folder, 100)


def test_failed_add_leaves_index_unchanged(spark, folder, monkeypatch):
    index = SuffixIndex(folder)
    index.add(documents(spark, [(1, generate_prose(80, 0))]))
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(type(folder), "write_bytes", lambda *_: 1 / 0)
        index.add(documents(spark, [(2, generate_prose(80, 0))]))
    index.add(documents(spark, [(3, generate_prose(80, 1))]))
    assert_rows(index.documents().select("doc_id", "spans"), [(1, []), (3, [])])
    assert all((Path(folder.path) / level.name).is_dir() for level in index.levels)


def test_remove_repeated_passages_matches_reference_on_sample_data(spark, sample_dir):
    docs = jobs.read_table(spark, sample_dir, "documents").collect()
    expected = []
    for doc, doc_spans in zip(
        docs, find_repeated_spans([doc.text for doc in docs], 200)
    ):
        n_bytes = len(remove_byte_spans(doc.text, []))
        remaining = remove_byte_spans(doc.text, doc_spans)
        expected.append(
            (
                doc.doc_id,
                n_bytes,
                n_bytes - len(remaining),
                len(doc_spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert_rows(jobs.remove_repeated_passages(spark, sample_dir), expected)
