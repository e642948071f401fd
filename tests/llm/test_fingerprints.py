"""Tests that parsing is locally consistent and that fingerprint similarity tracks text overlap."""

from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rostrum.llm import fingerprints
from rostrum.llm.arrays import flatten_bytes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def fingerprint(text):
    return fingerprints.fingerprint_texts(pa.array([text], pa.string()))


def fingerprint_similarity(text, other_text):
    return fingerprints.compare_fingerprints(
        fingerprint(text), fingerprint(other_text)
    )[0].as_py()


def levels(text):
    return list(fingerprints.parse_levels(*flatten_bytes(pa.array([text]))))


@settings(deadline=None)
@given(
    st.lists(st.one_of(st.none(), st.text("ab é", max_size=60)), min_size=1, max_size=8)
)
def test_fingerprints_are_batch_independent_and_unique_per_text(texts):
    batch_fingerprints = fingerprints.fingerprint_texts(
        pa.array(texts, pa.string())
    ).to_pylist()
    assert batch_fingerprints == [fingerprint(text)[0].as_py() for text in texts]
    assert len(set(batch_fingerprints)) == len({text or "" for text in texts})


@pytest.mark.parametrize(
    "text",
    [
        generate_prose(3000, 0),
        "ab" * 5000,
        "a" * 999,
        "".join(map(chr, range(1, 2000))),
    ],
)
def test_each_level_is_at_most_half_the_previous_size(text):
    sizes = [len(text.encode()), *(len(level.names) for level in levels(text))]
    assert sizes[-1] == 1 and all(
        2 * size <= prev_size for prev_size, size in zip(sizes, sizes[1:])
    )


@pytest.mark.parametrize("shift", [1, 2, 3, 10, 257])
def test_embedded_passage_preserves_most_phrases_at_any_offset(shift):
    passage = generate_prose(2000, 1)
    embedded_levels = levels(
        generate_prose(100, 2)[:shift] + passage + generate_prose(50, shift)
    )
    for standalone, embedded in zip(levels(passage)[:5], embedded_levels):
        embedded_phrases = set(
            zip((embedded.starts - shift).tolist(), embedded.names.tolist())
        )
        assert (
            len(
                set(zip(standalone.starts.tolist(), standalone.names.tolist()))
                - embedded_phrases
            )
            <= 10
        )


def test_fingerprint_similarity_approximates_phrase_jaccard():
    def get_phrase_hashes(text):
        return {
            phrase_hash
            for level in levels(text)[1:]
            for phrase_hash in level.names.tolist()
        }

    text = generate_prose(1500, 3)
    other_text = generate_prose(1500, 4, "zo")
    estimates = []
    for overlap in (0, 2000, 5000, 8000, len(text)):
        edited = other_text[: len(text) - overlap] + text[:overlap]
        estimates.append(fingerprint_similarity(text, edited))
        exact = len(get_phrase_hashes(text) & get_phrase_hashes(edited)) / len(
            get_phrase_hashes(text) | get_phrase_hashes(edited)
        )
        assert estimates[-1] == pytest.approx(exact, abs=0.12)
    assert estimates == sorted(estimates) and estimates[0] < 0.05 and estimates[-1] == 1


def test_long_text_is_not_truncated():
    text = generate_prose(200_000, 5)
    assert (
        fingerprint(text) != fingerprint(text + "!")
        and fingerprint_similarity(text, text + "!") > 0.95
    )


def test_edge_case_rows_are_preserved_and_fingerprinted(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (3, "a")])
    )
    result_df = fingerprints.with_fingerprints(
        docs_df.withColumnRenamed("key", "fingerprint")
    )
    rows = result_df.select(
        "*",
        fingerprints.estimate_similarity("fingerprint", "fingerprint"),
        fingerprints.estimate_similarity("text", "row"),
    )
    rows = rows.collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and {row[-2:] for row in rows} == {
        (1.0, None)
    }
    assert all(
        row.fingerprint == fingerprint(row.text or "")[0].as_py() for row in rows
    )
    assert fingerprints.with_fingerprints(documents(spark, [])).count() == 0


def test_phrases_reconstruct_text_and_hashes_do_not_collide(spark):
    shared_passage = generate_prose(300, 6, "жи")
    texts = [
        generate_prose(40, 7) + shared_passage,
        shared_passage + generate_prose(70, 8),
        None,
        "x",
    ]
    bytes_by_level = defaultdict(bytes)
    phrases_by_hash = defaultdict(set)
    for row in sorted(
        fingerprints.extract_phrases(documents(spark, texts, 1), min_level=3).collect()
    ):
        phrase = texts[row.doc_id].encode()[row.start : row.start + row.length]
        bytes_by_level[row.doc_id, row.level] += phrase
        phrases_by_hash[row.name].add((row.doc_id, phrase))
    assert all(
        reconstructed == texts[doc_id].encode()
        for (doc_id, _), reconstructed in bytes_by_level.items()
    )
    assert all(
        len({phrase for _, phrase in occurrences}) == 1
        for occurrences in phrases_by_hash.values()
    )
    assert sum(len(occurrences) == 2 for occurrences in phrases_by_hash.values()) > 50
