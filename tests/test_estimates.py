"""Test sketch error bounds, unbiased stratified sampling and PageRank convergence of attention scores."""

import math
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from rostrum.operators import estimates
from rostrum.plans import auditing, research
from rostrum.sources.tables import read_version
from tests.support import assert_rows, run_sql

WORD_CHAR = r"[\p{L}\p{M}\p{Nd}]"
WORD_PATTERN = regex.compile(WORD_CHAR + "+")
RELEASE_SUBQUERY = "(FROM statement_rows WHERE version = '1.0.0')"


def test_approx_statement_counts_are_within_tolerance_at_every_cube_level(
    spark, data_dir
):
    _, exact = run_sql(
        data_dir,
        """SELECT ['cell', 'version', 'file', 'all'][grouping(version, file_name) + 1], coalesce(version, ''),
                  coalesce(file_name, ''), count(*), count(DISTINCT url)
           FROM statement_rows GROUP BY CUBE (version, file_name)""",
    )
    approx_counts = {
        row[:4]: row[4]
        for row in auditing.approx_statement_counts(spark, data_dir).collect()
    }
    assert approx_counts == pytest.approx({row[:4]: row[4] for row in exact}, rel=0.03)


def test_merged_sketches_do_not_double_count_urls(spark):
    df = spark.range(600_000).selectExpr(
        "string(id % 2) AS version",
        "if(id < 10, 'no urls', 'large') AS file_name",
        "if(id < 10, null, string(id div 2)) AS url",
    )
    sketches = estimates.build_url_sketches(df)
    assert sketches.agg(F.max(F.length("sketch"))).first()[0] < 17_000
    file_counts_df = (
        estimates.estimate_statement_counts(sketches)
        .filter("level = 'file'")
        .select("file_name", "approx_statements")
    )
    assert dict(file_counts_df.collect()) == pytest.approx(
        {"no urls": 0, "large": 300_000}, rel=0.03
    )


def test_length_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = "SELECT version, file_name, list(length(text)) FROM statement_rows WHERE text IS NOT NULL GROUP BY ALL"
    exact = {
        (version, file): lengths for version, file, lengths in run_sql(data_dir, sql)[1]
    }
    for row in auditing.approx_length_quantiles(spark, data_dir).collect():
        lengths = exact.pop((row.version, row.file_name))
        assert (row.n_texts, row.max_length) == (len(lengths), max(lengths))
        for name, quantile in estimates.QUANTILES.items():
            assert row[name] in lengths
            assert sum(length <= row[name] for length in lengths) >= math.floor(
                (quantile - 0.005) * len(lengths)
            )
            assert sum(length < row[name] for length in lengths) <= math.ceil(
                (quantile + 0.005) * len(lengths)
            )
    assert not exact


def test_finds_all_frequent_words_with_counts_within_error_bound(spark, data_dir):
    counts = defaultdict(Counter)
    _, rows = run_sql(
        data_dir,
        f"SELECT language, text FROM {RELEASE_SUBQUERY} WHERE language || text IS NOT NULL",
    )
    for language, text in rows:
        counts[language.lower()].update(
            word.lower() for word in WORD_PATTERN.findall(text)
        )
    frequent_words = research.approx_frequent_words(spark, data_dir).collect()
    for language, word, n_words, approx_count in frequent_words:
        assert n_words == counts[language].total()
        assert counts[language][word] >= 0.004 * n_words
        assert abs(approx_count - counts[language][word]) <= 0.001 * n_words
    thresholds = {language: 0.005 * words.total() for language, words in counts.items()}
    required = {
        (name, word)
        for name, words in counts.items()
        for word, n in words.items()
        if n >= thresholds[name]
    }
    assert required <= {row[:2] for row in frequent_words}


def test_finds_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    text_expr = "CASE WHEN id % 1000 < 5 THEN 'common' WHEN id % 1000 < 8 THEN 'rarer' ELSE concat('w', id) END AS text"
    (row,) = estimates.find_frequent_words(
        spark.range(1_000_000).selectExpr("'English' AS language", text_expr)
    ).collect()
    assert row[:3] == ("english", "common", 1_000_000)
    assert abs(row.approx_count - 5_000) <= 1_000


def test_sample_has_expected_size_and_weight_per_stratum(spark, data_dir):
    sql = f"""SELECT file_name, url, year(min(date)) // 10 * 10
              FROM {RELEASE_SUBQUERY} WHERE url || date IS NOT NULL GROUP BY 1, 2"""
    statements = set(run_sql(data_dir, sql)[1])
    sizes = Counter((file, decade) for file, _, decade in statements)
    sample = research.hand_coding_sample(spark, data_dir).collect()
    assert len(set(sample)) == len(sample) and {row[:3] for row in sample} <= statements
    assert Counter((row.file_name, row.decade) for row in sample) == {
        key: min(size, 10) for key, size in sizes.items()
    }
    for row in sample:
        size = sizes[row.file_name, row.decade]
        assert (row.stratum_size, row.weight) == (size, size / min(size, 10))
    assert_rows(
        estimates.stratified_sample(
            read_version(spark, data_dir).repartition(5).orderBy("text")
        ),
        sample,
    )


def test_statements_are_sampled_uniformly(spark):
    # Each of 2,000 files has 20 statements, and statement k has 2k + 1 fragments.
    df = spark.range(800_000).selectExpr(
        "string(id div 400) AS file_name",
        "string(floor(sqrt(id % 400))) AS url",
        "DATE '2001-01-01' AS date",
    )
    sample_counts = dict(
        estimates.stratified_sample(df).groupBy("url").count().collect()
    )
    assert sample_counts == pytest.approx({str(k): 1_000 for k in range(20)}, abs=90)


def test_attention_scores_converge_to_pagerank_of_mention_graph(spark, data_dir):
    names_sql = """SELECT file_name, unnest([name_in_dataset] || coalesce(aliases, [])) AS name
                FROM country_catalog LEFT JOIN country_aliases USING (file_name)"""
    names = [
        (file, name)
        for file, name in run_sql(data_dir, names_sql)[1]
        if len(name or "") > 2
    ]
    urls = {file: defaultdict(set) for file, _ in names}
    _, rows = run_sql(
        data_dir,
        f"SELECT file_name, url, text FROM {RELEASE_SUBQUERY} WHERE url || text IS NOT NULL",
    )
    for speaker, url, text in rows:
        for file, name in names:
            whole_word_pattern = (
                f"(?<!{WORD_CHAR}){regex.escape(name)}(?!{WORD_CHAR})"
                if name in text
                else None
            )
            if (
                whole_word_pattern
                and speaker in urls
                and file != speaker
                and regex.search(whole_word_pattern, text)
            ):
                urls[speaker][file].add(url)

    scores = dict(research.country_attention_rank(spark, data_dir).collect())
    expected = dict.fromkeys(urls, 0.15 / len(urls))
    for speaker, mentions in urls.items():
        weights = {
            file: len(mention_urls) for file, mention_urls in mentions.items()
        } or dict.fromkeys(urls, 1)
        for file, weight in weights.items():
            expected[file] += 0.85 * scores[speaker] * weight / sum(weights.values())
    assert scores == pytest.approx(expected, abs=1e-12)
