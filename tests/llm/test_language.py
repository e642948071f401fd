"""Tests for language identification on held-out documents and rejection of unknown languages."""

import zlib

import pytest

from rostrum.llm import jobs
from rostrum.llm.language import LanguageModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_rows

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on synthetic languages: "both" uses two scripts, and "zo" has no labelled examples."""
    rows = [
        (generate_prose(5 + 3 * seed, seed, script), "both")
        for seed in range(60)
        for script in ("ta", "жи")
    ]
    rows += [
        (f"the quick brown fox {seed} jumps over the lazy dog", "fox")
        for seed in range(5)
    ]
    rows += [
        (generate_prose(50, 0, "zo"), None),
        (None, "nothing"),
        ("12 34", "digits"),
    ]
    return LanguageModel.fit(
        with_conflicting_columns(spark.createDataFrame(rows * 2, LABELLED_SCHEMA))
    )


def test_multi_script_language_has_centroid_per_script(spark, model):
    assert (
        model.languages == ["both", "fox"]
        and list(model.centroid_languages).count(0) > 1
    )
    rows = model.identify(
        documents(
            spark,
            [generate_prose(500, 99, "ta"), generate_prose(500, 99, "жи").upper()],
        )
    ).collect()
    assert all(row.lang_pred == "both" and row.score > 0.9 for row in rows)


def test_rejects_unknown_languages_and_accepts_short_text_in_known_language(
    spark, model
):
    texts = [
        generate_prose(200, 1, "zo"),
        "日本語のテキストです",
        generate_prose(4, 98),
        generate_prose(30, 97, "жи"),
    ]
    rows = sorted(model.identify(documents(spark, texts)).collect())
    assert [row.rejected for row in rows] == [True, True, False, False]
    assert {row.lang_pred for row in rows} <= set(model.languages)


def test_identify_handles_edge_case_rows_without_truncating_text(spark, model):
    long_text = "the quick brown fox " * 500 + generate_prose(150_000, 0)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "12 + 3² \u0301 😀"),
        (None, "lazy dog"),
        (None, "lazy dog"),
        (21, long_text),
    ]
    predictions = model.identify(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 and row.row == "mine" for row in predictions
    )
    undetermined = {
        (row.doc_id, row.score, row.rejected)
        for row in predictions
        if row.lang_pred == "und"
    }
    assert undetermined == {(doc_id, 0, True) for doc_id in (0, 1, 2, 20)}
    assert {
        row.doc_id: row.lang_pred for row in predictions if row.doc_id in (None, 21)
    } == {None: "fox", 21: "both"}


def test_fit_and_identify_handle_empty_input(spark, model):
    empty_model = LanguageModel.fit(spark.createDataFrame([], LABELLED_SCHEMA))
    assert_rows(
        empty_model.identify(documents(spark, ["words"])),
        [(0, "words", "und", 0.0, True)],
    )
    assert model.identify(documents(spark, [])).count() == 0


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(-5, 40)
    }
    rows = [
        (i, generate_prose(30, i), "secret" if is_held_out else "ta", None, None)
        for i, is_held_out in held_out.items()
    ]
    result_df = jobs.identify_languages(
        spark, write_tables(spark, tmp_path, documents=rows)
    )
    assert_rows(
        result_df.select("doc_id", "held_out", "lang_pred"),
        [(*item, "ta") for item in held_out.items()],
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    result_df = jobs.identify_languages(spark, sample_dir).join(
        jobs.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    held_out = result_df.filter("held_out").collect()
    assert len(held_out) > 200 and sum(
        row.lang_pred == row.lang for row in held_out
    ) >= 0.98 * len(held_out)
