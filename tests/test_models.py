"""Evaluate models on held-out data and on synthetic statements with known structure."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
import regex
from pyspark.sql.functions import col, lit, regexp_replace, spark_partition_id

from rostrum.models import labelling, layouts, positions
from rostrum.models.topics import TopicModel, word_counts
from rostrum.models.word_vectors import WordVectors
from rostrum.operators import skew
from rostrum.operators.scraping import SITE_SELECTORS, STATEMENT_FIELDS, scrape_entries
from rostrum.plans import learning
from rostrum.sources.tables import read_table
from rostrum.sources.workspace import materialize, materialize_observing
from tests.brute_force import CrawlTables, texts
from tests.support import assert_rows, get_final_plan, run_sql, settings, table

TRAINING_DAY = date(2001, 1, 1)
HELD_OUT_DAY = date(2001, 1, 5)


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def read_crawl_tables(spark, data_dir):
    return [
        read_table(spark, data_dir, name)
        for name in ("link_queue", "crawl_sites", "fetched_pages")
    ]


def statement_rows(spark, columns, *rows):
    defaults = (
        {"row_id": i, "file_name": "a", "url": f"u{i}", "language": "English"}
        for i in range(len(rows))
    )
    merged_rows = (
        base | dict(zip(columns.split(), row)) for base, row in zip(defaults, rows)
    )
    return table(spark, "statement_rows", *merged_rows)


@pytest.mark.parametrize(
    "job", [learning.classify_statement_type, learning.attribute_executive]
)
def test_held_out_accuracy_exceeds_baseline(spark, large_dir, folder, job):
    held_out = job(spark, large_dir, folder.path).filter("role = 'test'").collect()
    report = spark.read.parquet((folder / "accuracy").path).first()
    assert report.n_test == len(held_out) > 1_000
    assert report.accuracy == pytest.approx(
        sum(row.label == row.predicted for row in held_out) / len(held_out)
    )
    assert report.accuracy > report.baseline_accuracy + 0.35


@pytest.mark.parametrize("held_out_label", ["decree", "never seen"])
def test_predicts_types_for_edge_cases_regardless_of_held_out_label(
    spark, folder, held_out_label
):
    statements_df = statement_rows(
        spark,
        "type date text language",
        (held_out_label, HELD_OUT_DAY, "hereby ordered"),
        (" ", None, "my friends"),
        (None, None, None),
        (None, None, "hereby ordered", "Hindi"),
        (None, None, "hereby", None),
        *[(" Speech", None, "dear friends")] * 9,
        *[("DECREE", TRAINING_DAY, "hereby ordered")] * 3,
        ("Letter", TRAINING_DAY, "", None),
    )
    expected = [("u0", "test", "decree"), ("u4", "unlabelled", "letter")]
    expected += [(f"u{i}", "unlabelled", "speech") for i in (1, 2, 3)]
    assert_rows(
        labelling.predict_types(statements_df, folder).predictions.select(
            "url", "role", "predicted"
        ),
        expected,
    )


def test_predicts_only_executives_from_the_same_file(spark, folder):
    statements_df = statement_rows(
        spark,
        "file_name executive text",
        *((file, None, "tariffs") for file in "abc"),
        *[("a", "Ann", "tariffs"), ("a", "Abe", "schools"), ("b", "Bo", "roads")] * 3,
    )
    predictions_df = labelling.predict_executives(statements_df, folder).predictions
    assert_rows(
        predictions_df.select("file_name", "predicted"),
        [("a", "ann"), ("b", "bo"), ("c", None)],
    )


def english_word_counts(data_dir):
    sql = """SELECT file_name, url, string_agg(text, ' ') FROM statement_rows
             WHERE version = '1.0.0' AND lower(language) = 'english' AND url || text IS NOT NULL GROUP BY ALL"""
    word_pattern = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")
    return {
        row[:2]: Counter(word_pattern.findall(row[2].lower()))
        for row in run_sql(data_dir, sql)[1]
    }


def test_topics_are_balanced_and_reduce_word_entropy(spark, large_dir, folder):
    bags = english_word_counts(large_dir)
    assignments = learning.statement_topics(spark, large_dir, folder.path).collect()
    assert {row[:2]: row.n_words for row in assignments} == {
        key: bag.total() for key, bag in bags.items() if bag
    }

    def conditional_entropy(topics):
        counts_by_topic = defaultdict(Counter)
        for row, topic in zip(assignments, topics):
            counts_by_topic[topic].update(bags[row[:2]])
        totals = {topic: bag.total() for topic, bag in counts_by_topic.items()}
        bits = sum(
            n * math.log2(totals[topic] / n)
            for topic, bag in counts_by_topic.items()
            for n in bag.values()
        )
        return bits / sum(totals.values())

    topics = [row.topic for row in assignments]
    assert (
        set(topics) == set(range(12))
        and max(Counter(topics).values()) < len(topics) / 3
    )
    assert (
        conditional_entropy(topics)
        < conditional_entropy(random.Random(0).sample(topics, len(topics))) - 0.3
    )
    assert spark.read.parquet((folder / "leading_words").path).count() == 120


def test_each_synthetic_subject_maps_to_a_distinct_topic(spark):
    rng = random.Random(0)
    subjects = [i % 12 for i in range(1_200)]
    shared_words = [f"common{word}" for word in range(300)]
    subject_words = [
        [f"s{subject}w{word}" for word in range(20)] for subject in range(12)
    ]
    documents = (
        " ".join(
            rng.choices(shared_words, k=30) + rng.choices(subject_words[subject], k=10)
        )
        for subject in subjects
    )
    counts_df = word_counts(statement_rows(spark, "text", *zip(documents)))
    pair_counts = Counter(
        (subjects[int(row.url[1:])], row.topic)
        for row in TopicModel.fit(counts_df).assign(counts_df).collect()
    )
    matches = [pair for pair, n in pair_counts.items() if n >= 90]
    assert len(matches) == len({topic for _, topic in matches}) == 12


def test_topic_model_separates_subjects_by_rare_words_in_large_vocabulary(spark):
    rng = random.Random(0)
    common_text = " ".join(f"common{word}" for word in range(21_000))
    documents = [
        " ".join(f"s{i % 2}w{word}" for word in rng.sample(range(300), 25))
        for i in range(100)
    ]
    counts_df = word_counts(
        statement_rows(spark, "text", *zip(documents + [common_text] * 14))
    )
    topic_by_doc = {
        int(row.url[1:]): row.topic
        for row in TopicModel.fit(counts_df, n_topics=3).assign(counts_df).collect()
    }
    assert len({topic_by_doc[0], topic_by_doc[1], topic_by_doc[100]}) == 3
    assert sum(topic_by_doc[i] == topic_by_doc[i % 2] for i in range(100)) >= 90


def test_saved_topic_model_assigns_topics_to_new_statements(spark, folder):
    train_df = statement_rows(
        spark,
        "text",
        *[("rain flood",), ("flood river",), ("tax budget",), ("budget debt",)] * 3,
    )
    TopicModel.fit(word_counts(train_df), n_topics=2).save(folder)
    new_df = statement_rows(
        spark,
        "text",
        *zip(["Flood!", "river rain", "debt, debt", "unheard of", "...", None]),
    )
    assignments = {
        row.url: row
        for row in TopicModel.load(folder).assign(word_counts(new_df)).collect()
    }
    assert {url: row.n_words for url, row in assignments.items()} == {
        "u0": 1,
        "u1": 2,
        "u2": 2,
        "u3": 2,
    }
    assert assignments["u0"].topic == assignments["u1"].topic != assignments["u2"].topic


@pytest.mark.parametrize("statements", [[], [("alone",)], [("same words",)] * 3])
def test_topic_model_handles_fewer_statements_than_topics(spark, statements):
    counts_df = word_counts(statement_rows(spark, "text", *statements))
    assert [
        row.topic for row in TopicModel.fit(counts_df).assign(counts_df).collect()
    ] == [0] * len(statements)


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0])
def test_topic_model_avoids_sorts_and_large_partitions_with_one_shuffle_partition(
    spark, monkeypatch, broadcast_bytes
):
    def get_max_partition_size(df):
        return max(
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        )

    def materialize_with_size_check(df):
        assert "buckets" not in df.columns or get_max_partition_size(df) < 200
        return materialize(df)

    def materialize_with_plan_check(df, **aggregates):
        assert not regex.search(r"SortMergeJoin.*LeftOuter", get_final_plan(df))
        return materialize_observing(df, **aggregates)

    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(
        "rostrum.models.topics.materialize", materialize_with_size_check
    )
    monkeypatch.setattr(
        "rostrum.models.topics.materialize_observing", materialize_with_plan_check
    )
    documents = [
        " ".join(f"s{i % 2}w{word}" for word in range(300)) for i in range(400)
    ]
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        counts_df = materialize(
            word_counts(statement_rows(spark, "text", *zip(documents)))
        )
        assignments_df = TopicModel.fit(counts_df, n_topics=2).assign(counts_df)
        assert get_max_partition_size(
            assignments_df
        ) < 200 and "Sort" not in get_final_plan(assignments_df)
        actual = {
            (int(row.url[1:]) % 2, row.n_words, row.topic)
            for row in assignments_df.collect()
        }
    assert actual in ({(0, 300, 0), (1, 300, 1)}, {(0, 300, 1), (1, 300, 0)})


def test_recovers_true_positions_with_plausible_uncertainty(spark):
    rng = np.random.default_rng(0)
    ground_truth = {
        "ann": (-1.5, 60),
        "bo": (1.2, 60),
        "cy": (-0.4, 60),
        "di": (0.6, 60),
        "ed": (0.1, 5),
        "rare": (0.0, 2),
    }
    word_weights, rows = rng.normal(0, 0.4, 100), []
    for year, (name, (position, n_statements)) in enumerate(
        ground_truth.items(), start=2000
    ):
        for _ in range(n_statements):
            counts = rng.poisson(np.exp(word_weights * position))
            rows.append(
                (
                    "a",
                    name,
                    date(year, 1, 1),
                    " ".join(f"w{word}" for word in np.repeat(range(100), counts)),
                )
            )
    rows += [("alone", "solo", None, "nobody to compare with")] * 9
    rows += [("a", None, None, "w1"), ("a", "ann", None, None)]

    positions_df = positions.estimate_executive_positions(
        statement_rows(spark, "file_name executive date text", *rows)
    )
    estimates = {row.executive: row for row in positions_df.collect()}
    solo = estimates.pop("solo")
    rare = estimates.pop("rare")
    assert (solo.position, solo.reason) == (
        None,
        "only_executive",
    ) and rare.std_error > estimates["ed"].std_error
    assert sorted(estimates) == ["ann", "bo", "cy", "di", "ed"]
    assert (
        np.corrcoef(
            [(row.position, ground_truth[name][0]) for name, row in estimates.items()],
            rowvar=False,
        )[0, 1]
        > 0.995
    )
    assert (
        estimates["ann"].upper
        < estimates["cy"].lower
        < estimates["cy"].upper
        < estimates["di"].lower
    )
    assert estimates["ed"].std_error > 1.5 * estimates["di"].std_error > 0


def test_positions_for_300_executives_match_exact_svd(spark):
    rng = np.random.default_rng(1)
    counts = rng.poisson(
        2 * np.exp(np.outer(rng.normal(0, 1, 300), rng.normal(0, 0.3, 60)))
    )
    rows = [
        (f"e{i:03d}", " ".join(f"w{word}" for word in np.repeat(range(60), row)))
        for i, row in enumerate(counts)
    ]
    estimates = (
        positions.estimate_executive_positions(
            statement_rows(spark, "executive text", *rows)
        )
        .orderBy("executive")
        .collect()
    )
    row_masses = counts.sum(axis=1) / counts.sum()
    expected = np.linalg.svd(
        counts / np.sqrt(np.outer(row_masses, counts.sum(axis=0)))
    )[0][:, 1] / np.sqrt(row_masses)
    assert [row.position for row in estimates] == pytest.approx(
        -np.sign(expected[0]) * expected, abs=2e-3
    )


def test_every_sample_executive_has_either_a_position_or_a_reason(spark, sample_dir):
    sql = """SELECT DISTINCT file_name, lower(trim(language, ' ')) AS l, lower(trim(executive, ' ')) AS e
             FROM statement_rows WHERE version = '1.0.0' AND url IS NOT NULL AND l <> '' AND e <> ''"""
    estimates = learning.scale_executive_positions(spark, sample_dir).collect()
    assert sorted(
        (row.file_name, row.language, row.executive) for row in estimates
    ) == sorted(run_sql(sample_dir, sql)[1])
    assert all((row.position is None) != (row.reason is None) for row in estimates)


def test_nearest_neighbours_cooccur_with_their_keyword(spark, large_dir, folder):
    bags = list(english_word_counts(large_dir).values())
    neighbours = learning.expand_issue_keywords(spark, large_dir, folder.path).collect()

    def doc_frequency(keyword, documents):
        return sum(keyword in bag for bag in documents) / len(documents)

    lifts = [
        doc_frequency(row.keyword, [bag for bag in bags if row.word in bag])
        / doc_frequency(row.keyword, bags)
        for row in neighbours
    ]
    assert len(neighbours) == 50 and sum(lift >= 3 for lift in lifts) >= 45
    corpus_counts = Counter(word for bag in bags for word in bag.elements())
    saved_vectors = {
        row.word: row
        for row in WordVectors.load(folder / "word_vectors").words.collect()
    }
    assert {word: row.n_uses for word, row in saved_vectors.items()} == {
        word: n for word, n in corpus_counts.items() if n >= 5
    }
    ranked_words = sorted(
        (-np.dot(row.vector, saved_vectors["trade"].vector), word)
        for word, row in saved_vectors.items()
    )
    assert [row.word for row in sorted(neighbours) if row.keyword == "trade"] == [
        word for _, word in ranked_words[1:11]
    ]


@pytest.mark.parametrize(
    "statements, expected",
    [([], []), ([("tax debt rare",), ("tax debt " * 4,)], ["debt"])],
)
def test_keywords_without_a_vector_or_with_few_neighbours_return_fewer_rows(
    spark, statements, expected
):
    vectors = WordVectors.fit(
        word_counts(statement_rows(spark, "text", *statements)), n_iterations=1
    )
    assert [
        row.word for row in vectors.nearest(["Tax", "rare", "absent"]).collect()
    ] == expected


def test_jobs_handle_oversized_character_reference(spark, awkward_dir):
    queue_df, sites_df, fetches_df = read_crawl_tables(spark, awkward_dir)
    malformed_df = fetches_df.withColumn(
        "html", regexp_replace("html", r"(?s)\A(.)", f"<meta name=&#{'9' * 5_000};>$1")
    )
    assert layouts.suggest_selectors(queue_df, sites_df, malformed_df).count() > 0
    outcomes = (
        scrape_entries(queue_df, df).select("queue_id", "status")
        for df in (malformed_df, fetches_df)
    )
    assert_rows(next(outcomes), next(outcomes).collect())


def test_recovers_masked_selectors(spark, large_dir):
    queue_df, sites_df, fetches_df = read_crawl_tables(spark, large_dir)
    masked_sites_df = sites_df.withColumns(
        {column: lit(None).cast("string") for column in SITE_SELECTORS.values()}
    )
    suggestions = layouts.suggest_selectors(
        queue_df, masked_sites_df, fetches_df
    ).collect()
    suggested_selectors = {
        (row.site_id, row.field): row.selector for row in suggestions
    }

    crawl = CrawlTables(large_dir)
    outcomes = defaultdict(list)
    for entry in crawl.queue:
        html = crawl.pages.get(entry["url"])
        for field, column in SITE_SELECTORS.items():
            true_selector = crawl.sites.get(entry["site_id"], {}).get(column)
            if (
                true_selector
                and texts(html, true_selector)
                and not texts(html, STATEMENT_FIELDS[field].source)
            ):
                suggestion = suggested_selectors.get((entry["site_id"], field))
                outcomes[field].append(
                    suggestion is not None
                    and texts(html, suggestion) == texts(html, true_selector)
                )
    assert {
        field: sum(hits) / len(hits) for field, hits in outcomes.items()
    } == pytest.approx(dict.fromkeys(STATEMENT_FIELDS, 1), abs=0.1)
    assert not [
        selector for selector in suggested_selectors.values() if "footer" in selector
    ]


def test_suggests_no_selectors_without_valid_training_pages(spark, awkward_dir):
    queue_df, sites_df, fetches_df = read_crawl_tables(spark, awkward_dir)
    suggestions_df = layouts.suggest_selectors(queue_df, sites_df, fetches_df)
    assert suggestions_df.count() > 0
    empty_df = layouts.suggest_selectors(
        queue_df.filter(col("url").endswith("odd")), sites_df, fetches_df
    )
    assert empty_df.isEmpty() and empty_df.dtypes == suggestions_df.dtypes
