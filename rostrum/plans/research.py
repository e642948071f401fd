"""Jobs that derive research tables from a single release."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower

from rostrum.operators import (
    coverage,
    estimates,
    matrices,
    mentions,
    statements,
    wording,
)
from rostrum.plans.inputs import read_catalog
from rostrum.schema import DEFAULT_VERSION
from rostrum.sources.tables import read_table, read_version
from rostrum.sources.workspace import get_output_folder, write_tables


def country_year_panel(
    spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION
) -> DataFrame:
    """Build a gap-filled country-year panel with the six codes used as join keys by other political datasets."""
    return coverage.build_year_panel(
        read_version(spark, data_dir, version),
        read_table(spark, data_dir, "country_codes"),
    )


def reassemble_statements(
    spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION
) -> DataFrame:
    """Concatenate each statement's text fragments into a single document."""
    return statements.assemble_statements(read_version(spark, data_dir, version))


def statement_type_rollup(
    spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION
) -> DataFrame:
    """Aggregate corpus size by country file and statement type, with subtotals."""
    return coverage.rollup_by_file_and_type(read_version(spark, data_dir, version))


def executive_spells(
    spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION
) -> DataFrame:
    """Infer each country's sequence of executive tenures from statement attributions."""
    return coverage.find_executive_tenures(read_version(spark, data_dir, version))


def fill_missing_executives(
    spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION
) -> DataFrame:
    """Return rows with a missing executive, forward-filled from the last known value in the same file."""
    return coverage.forward_fill_executives(read_version(spark, data_dir, version))


def keyword_trends(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = ("energy", "security", "trade", "health", "climate"),
    language: str = "English",
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Compute keyword frequencies by country and year for the given language."""
    rows = read_version(spark, data_dir, version, spread=True)
    return wording.compute_keyword_rates(
        rows.filter(lower("language") == language.lower()), keywords
    )


def keyword_in_context(
    spark: SparkSession,
    data_dir: str,
    word: str = "treaty",
    width: int = 5,
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Return each occurrence of a word with its left and right context, for close reading."""
    occurrences = wording.build_concordance(
        read_version(spark, data_dir, version), word, width
    )
    return occurrences.select(
        "row_id", "word_no", "file_name", "url", "date", "left_context", "right_context"
    )


def distinctive_terms(
    spark: SparkSession, data_dir: str, n: int = 10, version: str = DEFAULT_VERSION
) -> DataFrame:
    """Return each executive's top ``n`` terms by TF-IDF, relative to the country's other executives."""
    return wording.find_distinctive_words(
        read_version(spark, data_dir, version, spread=True), n
    )


def search_statements(
    spark: SparkSession,
    data_dir: str,
    phrases: Sequence[str] = (
        "energy prices",
        "border security treaty",
        "flood harvest",
    ),
    n: int = 20,
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Return the top ``n`` statements for each search phrase, ranked by BM25."""
    return wording.search(
        read_version(spark, data_dir, version, spread=True), phrases, n
    )


def export_document_term_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Export and return a sparse TF-IDF document-term matrix of statements, for downstream text models.

    Atomically writes ``matrix`` (partitioned by language), ``vocabulary`` and ``statements`` under ``document_terms``.
    """
    folder = (
        get_output_folder(spark, output_dir, "export_document_term_matrix")
        / "document_terms"
    )
    if folder.exists():
        raise FileExistsError(folder.path)
    dtm = matrices.build_document_term_matrix(
        read_version(spark, data_dir, version, spread=True)
    )
    with folder.parent.staging() as staging_folder:
        write_tables(
            staging_folder, vocabulary=dtm.vocabulary, statements=dtm.statements
        )
        dtm.matrix.write.partitionBy("language").parquet(
            (staging_folder / "matrix").path
        )
        staging_folder.move_to(folder)
    stored = spark.read.schema(dtm.matrix.schema).parquet((folder / "matrix").path)
    return stored.fillna({"language": ""}).select(*dtm.matrix.columns)


def country_pair_similarity(
    spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION
) -> DataFrame:
    """Compute pairwise cosine similarity between countries' TF-IDF vectors, by language and year."""
    return matrices.compute_profile_similarities(
        read_version(spark, data_dir, version, spread=True)
    )


def country_mentions(
    spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION
) -> DataFrame:
    """Count each country's yearly mentions of every other country, matching any cataloged name."""
    return mentions.count_yearly_mentions(
        read_version(spark, data_dir, version, spread=True),
        read_catalog(spark, data_dir),
    )


def country_attention_rank(
    spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION
) -> DataFrame:
    """Score countries by PageRank on the country mention graph."""
    return mentions.compute_mention_page_rank(
        read_version(spark, data_dir, version, spread=True),
        read_catalog(spark, data_dir),
    )


def approx_frequent_words(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.005,
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Estimate the most frequent words per language, for exploratory analysis and stop word lists."""
    return estimates.find_frequent_words(
        read_version(spark, data_dir, version, spread=True), min_share
    )


def hand_coding_sample(
    spark: SparkSession,
    data_dir: str,
    per_stratum: int = 10,
    seed: int = 0,
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Draw a weighted random sample of statements, stratified by country and decade, for manual annotation."""
    return estimates.stratified_sample(
        read_version(spark, data_dir, version), per_stratum, seed
    )
