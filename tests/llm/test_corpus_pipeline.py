"""Tests that each pipeline stage removes exactly the documents it targets. Junk and toxic texts are synthetic."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from rostrum.llm import jobs
from rostrum.sources.workspace import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    reference_token_ids,
    generate_prose,
    with_conflicting_columns,
    words,
    write_tables,
)
from tests.support import assert_rows

PASSAGE = generate_prose(60, "passage")

CLEAN_DOCS = {doc_id: generate_prose(40 + doc_id, doc_id) for doc_id in range(100)} | {
    100: generate_prose(30_000, "long")
}
JUNK_DOCS = {doc_id: "$$$ ".join(words(50, doc_id)) for doc_id in range(200, 220)} | {
    220: None,
    221: " ",
}
TOXIC_DOCS = {
    doc_id: f"{generate_prose(40, doc_id)} you grobnak {generate_prose(40, -doc_id)}"
    for doc_id in range(300, 330)
}
FOREIGN_DOCS = {
    401: generate_prose(80, 401).translate(
        str.maketrans("tarimokensulbd", "qyzwxjvpghcfqz")
    )
}
DUPLICATE_DOCS = {501: CLEAN_DOCS[90], 503: CLEAN_DOCS[91] + " Ta."}
SHARED_PASSAGE_DOCS = {
    601: f"{generate_prose(90, 601)}\n{PASSAGE}",
    603: f"{PASSAGE} {generate_prose(90, 603)}",
    605: PASSAGE,
}


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    texts = (
        CLEAN_DOCS
        | JUNK_DOCS
        | TOXIC_DOCS
        | FOREIGN_DOCS
        | DUPLICATE_DOCS
        | SHARED_PASSAGE_DOCS
    )
    rows = [
        (i, text, None if i in (7, 401) else "ta", f"s{i % 3}", text and len(text))
        for i, text in texts.items()
    ]
    rows += [rows[5], (None, generate_prose(50, "no id"), "ta", None, None)]
    labels = [
        (i, int(i not in JUNK_DOCS), int(i in TOXIC_DOCS)) for i in texts if i % 2 == 0
    ]
    return write_tables(
        spark, tmp_path_factory.mktemp("planted"), documents=rows, labels=labels
    )


def test_stages_drop_expected_documents_and_preserve_schema(spark, planted_dir):
    docs_df = with_conflicting_columns(jobs.read_table(spark, planted_dir, "documents"))
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES,
        [JUNK_DOCS | TOXIC_DOCS, FOREIGN_DOCS, DUPLICATE_DOCS, [605]],
    ):
        filtered_df = materialize(stage(spark, docs_df, planted_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert {row.doc_id for row in docs_df.collect()} - {
            row.doc_id for row in filtered_df.collect()
        } == set(dropped_ids)
        docs_df = filtered_df

    rows = docs_df.collect()
    expected = CLEAN_DOCS | {
        None: generate_prose(50, "no id"),
        601: generate_prose(90, 601) + "\n",
        603: " " + generate_prose(90, 603),
    }
    assert (
        len(rows) == len(expected)
        and {row.doc_id: row.text for row in rows} == expected
    )
    assert all(
        row.n_chars == len(row.text)
        and {row[name] for name in CONFLICTING_COLUMN_NAMES} == {"mine"}
        for row in rows
    )
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs_df, planted_dir).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        len(reference_token_ids(text)) + 1 for text in expected.values()
    )


EDGE_CASE_ROWS = {
    "null text": (900, None, "ta", "s0", None),
    "empty": (901, "", "ta", "s0", 0),
    "all null": (None, None, None, None, None),
    "only a text": (None, generate_prose(50, "alone"), None, None, None),
    "repeated": (902, generate_prose(50, "twice"), "ta", "s0", 1),
    "repeated again": (902, generate_prose(50, "twice"), "ta", "s0", 1),
    "same id": (902, generate_prose(50, "other"), "ta", "s0", 1),
}


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(
        spark.createDataFrame(
            list(EDGE_CASE_ROWS.values()), jobs.SCHEMAS["documents"]
        ).coalesce(2)
    )


@pytest.mark.parametrize(
    "stage, dropped",
    [
        (corpus_pipeline.filter_by_quality, {"null text", "empty", "all null"}),
        (corpus_pipeline.filter_by_language, {"null text", "empty", "all null"}),
        (corpus_pipeline.drop_near_duplicates, {"repeated again"}),
        (corpus_pipeline.cut_repeated_passages, {"repeated", "repeated again"}),
    ],
)
def test_each_filter_handles_edge_case_rows_in_isolation(
    spark, planted_dir, odd_docs, stage, dropped
):
    docs_df = odd_docs.withColumns(
        dict.fromkeys(["document", "keep", "rejected", "was_cut", "a.b"], lit("mine"))
    )
    filtered_df = stage(spark, docs_df, planted_dir)
    assert filtered_df.dtypes == docs_df.dtypes
    extra_values = ("mine",) * (len(docs_df.columns) - 5)
    assert_rows(
        filtered_df.drop("n_chars"),
        [
            row[:4] + extra_values
            for case, row in EDGE_CASE_ROWS.items()
            if case not in dropped
        ],
    )


def test_packing_includes_every_edge_case_row(spark, planted_dir, odd_docs):
    chunks_df = corpus_pipeline.pack_sequences(spark, odd_docs, planted_dir).select(
        "doc_id", "length"
    )
    assert_rows(
        chunks_df,
        [
            (doc_id, len(reference_token_ids(text)) + 1)
            for doc_id, text, *_ in EDGE_CASE_ROWS.values()
        ],
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run_pipeline(
        spark, write_tables(spark, tmp_path, documents=[], labels=[])
    )
    assert result_df.count() == 0 and "sequence_id" in result_df.columns
