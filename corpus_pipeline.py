"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. All stages except the last preserve their input columns, including extra ones. Every stage
returns an empty result for empty input, processes texts without truncation, and treats each row as a document even if
its id is null or duplicated. A null in any column other than ``text`` never causes a document to be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct

from rostrum.llm.jaccard import JaccardJoin
from rostrum.llm.jobs import fit_quality_model, pack_texts, read_table
from rostrum.llm.language import LanguageModel
from rostrum.llm.spans import text_outside
from rostrum.llm.suffix_index import with_repeated_spans
from rostrum.sources.workspace import discard_materialized, materialize


def _wrap_row_in_struct(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select the required columns plus the full row as a struct, so operator output cannot overwrite input columns."""
    return docs.select(struct("*").alias("document"), *required_cols)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose probability of being junk or toxic exceeds 0.5, and those with null or blank text."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        model.classify(_wrap_row_in_struct(docs, "text", "source", "lang"))
        .filter("keep")
        .select("document.*")
    )


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages or contain no letters.

    Classification uses only the text, so a document with a null ``lang`` may be kept, while one with null text is
    dropped. If no document has a ``lang``, the model has no languages and all documents are dropped.
    """
    return (
        LanguageModel.fit(docs)
        .identify(_wrap_row_in_struct(docs, "text"))
        .filter("not rejected")
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles).

    Null ids sort last, and one copy of duplicate rows is kept. Null and blank texts never match and are always kept.
    """
    join = JaccardJoin(docs)
    deduplicated_df = join.survivors()
    join.release(keep_documents=True)
    return deduplicated_df


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 200 bytes, recompute ``n_chars``, and drop documents left blank as a result.

    Every occurrence is removed, so all copies of a sufficiently long duplicate row are dropped. Null, blank and short
    texts are kept.
    """
    wrapped_df = docs.select(
        struct("*").withField("text", lit("")).alias("document"), "text"
    )
    spans_df = with_repeated_spans(wrapped_df)
    cleaned_df = spans_df.select(
        "document",
        text_outside("text", "spans").alias("text"),
        (size("spans") > 0).alias("was_cut"),
    )
    document = (
        col("document")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("bigint"))
    )
    filtered_df = cleaned_df.filter(~col("was_cut") | col("text").rlike(r"\S"))
    return filtered_df.select(document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, one row per chunk. Null text yields only the end-of-text token."""
    return pack_texts(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("language_id", filter_by_language),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents", spread=True)
    for _, stage in STAGES:
        result = materialize(stage(spark, docs, sf_dir))
        discard_materialized(docs)
        docs = result
    return docs
