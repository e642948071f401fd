"""Test the quality classifier on held-out labels, and its site priors on synthetic sites and junk texts."""

import pytest
from pyspark.sql.functions import avg, col, expr, lit, when

from rostrum.llm import jobs, quality
from rostrum.llm.quality import QualityModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, count_shuffled_bytes

DOCS_SCHEMA = "doc_id bigint, text string, url string"
LABELS_SCHEMA = "doc_id bigint, good int"


def junk(seed):
    return "!! ".join(words(60, seed)).upper()


def fit(docs, labels, **options):
    site_cols = {"host": quality.url_host("url"), "path": quality.url_section("url")}
    return QualityModel.fit(
        docs, labels, {"junk": col("good") == 0}, **site_cols, **options
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Fit a model on synthetic sites with known junk rates, specified as (document count, junk count)."""
    sites = {
        f"plain{host_index}.example/{path}": (20, 2)
        for host_index in range(6)
        for path in "ab"
    }
    sites |= {
        "farm.example/a": (40, 36),
        "farm.example/b": (40, 34),
        "farm.example/c": (40, 35),
    }
    sites |= {
        "farm.example/new": (1, 0),
        "tiny.example/a": (2, 2),
        "plain0.example/forum": (40, 24),
    }
    ground_truth = [
        (site, doc_index < n_junk)
        for site, (n_docs, n_junk) in sites.items()
        for doc_index in range(n_docs)
    ]
    rows = [
        (i, junk(i) if is_junk else generate_prose(60, i), f"https://{site}/{i}")
        for i, (site, is_junk) in enumerate(ground_truth)
    ]
    labels = [
        (i, int(not is_junk))
        for i, (_, is_junk) in enumerate(ground_truth)
        if i % 3 == 0
    ]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA)
    return fit(docs, spark.createDataFrame(labels, LABELS_SCHEMA)), docs, ground_truth


def test_priors_reflect_host_and_path_rates_with_shrinkage_for_sparse_sites(
    spark, planted
):
    model, docs, ground_truth = planted
    rows = sorted(model.classify(docs).collect())
    assert [row.junk for row in rows] == [is_junk for _, is_junk in ground_truth]
    site_priors = {site: row.junk_prior for (site, _), row in zip(ground_truth, rows)}
    global_rate = model.priors["junk"].rate
    assert site_priors["plain3.example/a"] < 0.2 and site_priors["farm.example/a"] > 0.8
    assert (
        2 * site_priors["plain0.example/a"]
        < site_priors["plain0.example/forum"]
        < 24 / 40
    )
    assert site_priors["farm.example/new"] > 0.7
    assert global_rate < site_priors["tiny.example/a"] < 0.7


def test_junk_score_increases_with_site_prior_for_identical_text(spark, planted):
    urls = [
        "https://plain1.example/a/x",
        "https://unseen.example/a/x",
        "https://FARM.example/a/x",
    ]
    docs = spark.createDataFrame(
        [(i, generate_prose(30, 0) + junk(0)[:200], url) for i, url in enumerate(urls)],
        DOCS_SCHEMA,
    )
    rows = sorted(planted[0].classify(docs).collect())
    assert rows[0].junk_score < rows[1].junk_score < rows[2].junk_score
    assert rows[1].junk_prior == pytest.approx(planted[0].priors["junk"].rate, abs=1e-6)


def test_classify_handles_edge_cases_and_does_not_truncate_text(spark, planted):
    rows = [(i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, generate_prose(50, 1), "not a url")
    ] * 2
    rows += [
        (50, generate_prose(100_000, 2), ""),
        (51, generate_prose(20_000, 3) + junk(3) * 2000, ""),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA)
    ).withColumn("KEEP", lit("mine"))
    result = planted[0].classify(docs).collect()
    keep_by_id = {row.doc_id: row.keep for row in result}
    assert len(result) == len(rows) and {
        (row.evidence, row.host) for row in result
    } == {("mine", "mine")}
    assert [keep_by_id[doc_id] for doc_id in (0, 1, 2, None, 50, 51)] == [
        False,
        False,
        False,
        True,
        True,
        False,
    ]
    assert all(row.junk_score == row.junk_prior for row in result if not row.text)


@pytest.mark.usefixtures("nothing_is_small")
def test_classify_does_not_shuffle_text_when_sites_exceed_broadcast_threshold(spark):
    rows = [
        (i, generate_prose(2_000, i), f"https://host{i % 7}.example/a/")
        for i in range(40)
    ]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA)
    predictions = (
        fit(docs, spark.createDataFrame([], LABELS_SCHEMA))
        .classify(docs)
        .select("doc_id", "junk_score", "keep")
    )
    assert (
        0
        < count_shuffled_bytes(predictions)
        < sum(len(text) for _, text, _ in rows) / 20
    )
    assert_rows(predictions.select("doc_id", "keep"), [(i, True) for i in range(40)])


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (0, 1), (1, None), (None, 0), (77, 0)]]
)
def test_keeps_all_nonblank_documents_without_labeled_defects(spark, labels):
    docs = spark.createDataFrame(
        [(0, generate_prose(20, 0), None), (1, junk(1), None), (2, None, None)],
        DOCS_SCHEMA,
    )
    model = fit(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert_rows(
        model.classify(docs).select("doc_id", "keep"),
        [(0, True), (1, True), (2, False)],
    )


def test_empty_input_returns_empty_result(spark):
    docs = spark.createDataFrame([], DOCS_SCHEMA)
    assert (
        fit(docs, spark.createDataFrame([], LABELS_SCHEMA)).classify(docs).count() == 0
    )


def test_held_out_recall_for_junk_toxic_and_clean_documents(spark, data_root):
    docs, labels = (
        jobs.read_table(spark, str(data_root / "sf0.1"), name, True)
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    predictions = jobs.fit_quality_model(docs, labels.filter(~is_held_out)).classify(
        docs
    )
    labeled_predictions = predictions.join(
        labels.filter(is_held_out).toDF("doc_id", "good", "bad"), "doc_id"
    )
    expected_flags = {
        "good = 0": "low_quality",
        "bad = 1": "toxic",
        "good = 1 and bad = 0": "keep",
    }
    junk_recall, toxic_recall, clean_recall = labeled_predictions.agg(
        *(
            avg(when(expr(condition), col(flag).cast("int")))
            for condition, flag in expected_flags.items()
        )
    ).first()
    assert junk_recall > 0.95 and toxic_recall > 0.8 and clean_recall > 0.99
