"""Machine learning jobs that impute missing labels and help extend the corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower

from rostrum.models import labelling, layouts, positions
from rostrum.models.topics import TopicModel, word_counts
from rostrum.models.word_vectors import WordVectors
from rostrum.schema import DEFAULT_VERSION
from rostrum.sources.tables import read_table, read_version
from rostrum.sources.workspace import (
    discard_materialized,
    materialize,
    get_output_folder,
    write_tables,
)


def classify_statement_type(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Predict the type of held-out and unlabelled statements. Writes the ``model`` and its ``accuracy``."""
    output_folder = get_output_folder(spark, output_dir, "classify_statement_type")
    result = labelling.predict_types(
        read_version(spark, data_dir, version, spread=True), output_folder / "model"
    )
    write_tables(output_folder, accuracy=result.accuracy)
    return result.predictions


def attribute_executive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Predict the executive for held-out and unattributed statements. Writes the ``model`` and its ``accuracy``."""
    output_folder = get_output_folder(spark, output_dir, "attribute_executive")
    result = labelling.predict_executives(
        read_version(spark, data_dir, version, spread=True), output_folder / "model"
    )
    write_tables(output_folder, accuracy=result.accuracy)
    return result.predictions


def statement_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_topics: int = 12,
    language: str = "English",
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Assign each statement in ``language`` its dominant topic. Writes the ``model`` and per-topic ``leading_words``."""
    output_folder = get_output_folder(spark, output_dir, "statement_topics")
    rows_df = read_version(spark, data_dir, version, spread=True).filter(
        lower("language") == language.lower()
    )
    word_counts_df = materialize(word_counts(rows_df))
    TopicModel.fit(word_counts_df, n_topics).save(output_folder / "model")
    model = TopicModel.load(output_folder / "model")
    write_tables(output_folder, leading_words=model.leading_words())
    return model.assign(word_counts_df)


def expand_issue_keywords(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keywords: Sequence[str] = ("energy", "security", "trade", "health", "climate"),
    n: int = 10,
    language: str = "English",
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Expand each keyword into an issue dictionary of its ``n`` nearest neighbours. Writes the ``word_vectors``."""
    vectors_folder = (
        get_output_folder(spark, output_dir, "expand_issue_keywords") / "word_vectors"
    )
    rows_df = read_version(spark, data_dir, version, spread=True).filter(
        lower("language") == language.lower()
    )
    word_counts_df = materialize(word_counts(rows_df))
    WordVectors.fit(word_counts_df).save(vectors_folder)
    discard_materialized(word_counts_df)
    return WordVectors.load(vectors_folder).nearest(keywords, n)


def scale_executive_positions(
    spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION
) -> DataFrame:
    """Estimate the latent positions of each country's executives from word usage, with 95% intervals."""
    return positions.estimate_executive_positions(
        read_version(spark, data_dir, version, spread=True)
    )


def suggest_site_selectors(
    spark: SparkSession, data_dir: str, min_confidence: float = 0.5
) -> DataFrame:
    """Suggest replacements for site selectors that fail to extract a field, learned from successfully scraped pages."""
    queue_df = read_table(spark, data_dir, "link_queue")
    sites_df = read_table(spark, data_dir, "crawl_sites")
    return layouts.suggest_selectors(
        queue_df, sites_df, read_table(spark, data_dir, "fetched_pages"), min_confidence
    )
