"""TF-IDF matrices for a release: the document-term matrix and cosine similarity of countries' yearly word profiles."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    get,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    posexplode,
    size,
    sqrt,
    try_divide,
    when,
    year,
)

from rostrum.functions.text import words
from rostrum.operators.bags import statement, build_word_bags
from rostrum.operators.skew import (
    fits_broadcast,
    lookup_join,
    with_running_count,
    compute_num_tasks,
    with_range_blocks,
)
from rostrum.operators.statements import METADATA, first_known
from rostrum.schema import STATEMENT_KEY
from rostrum.sources.workspace import materialize, materialize_observing

PROFILE_KEY = ("language", "year", "file_name")

CELLS_PER_TASK = 2**20


class DocumentTermMatrix(NamedTuple):
    """A sparse matrix with one row per statement and word, plus the dimension tables for its two axes."""

    matrix: DataFrame
    vocabulary: DataFrame
    statements: DataFrame


def _normalize(value: Column, norm: Column) -> Column:
    return coalesce(try_divide(value, norm), lit(0.0))


def build_document_term_matrix(df: DataFrame) -> DocumentTermMatrix:
    """Compute each statement's term frequencies (``n_uses``) and TF-IDF ``weight``, L2-normalized per statement.

    A statement's language is its first known value in lowercase, or empty. Each language has its own vocabulary, with
    ``term_no`` assigned by descending document frequency. No stage holds an entire language, word or very long
    statement in one task. The matrix is range-partitioned by language, so it can be written without a shuffle.
    """
    df = df.filter(col("url").isNotNull())
    metadata = df.groupBy(*STATEMENT_KEY).agg(
        *map(first_known, METADATA), count("*").alias("n_fragments")
    )
    metadata = metadata.withColumn("language", coalesce(lower("language"), lit("")))
    statements = materialize(metadata)
    bags = build_word_bags(df).join(
        statements.select(statement(), "language"), "statement"
    )
    bags = bags.withColumn("bag", monotonically_increasing_id())
    bags, metrics = materialize_observing(bags, n_cells=F.sum(size("words")))
    cells = bags.select("language", explode("words").alias("word"))

    negated_doc_freqs = cells.groupBy("language", "word").agg(
        (-count("*")).alias("rarity")
    )
    window_cols = ["language"], ["rarity", "word"]
    blocks = with_range_blocks(materialize(negated_doc_freqs), *window_cols, "block")
    indexed_terms = with_running_count(
        blocks, *window_cols, col("block"), lit(True), "term_no"
    )
    term_stats = lookup_join(
        indexed_terms, statements.groupBy("language").count(), ["language"]
    )
    term_stats = term_stats.withColumn("n_statements", -col("rarity"))
    idf = log(col("count") / col("n_statements")).alias("idf")
    vocabulary = materialize(
        term_stats.select("language", "term_no", "word", "n_statements", idf)
    )

    n_tasks = compute_num_tasks(
        df.sparkSession, metrics["n_cells"] or 0, CELLS_PER_TASK
    )
    return DocumentTermMatrix(
        _compute_normalized_weights(bags, vocabulary, n_tasks), vocabulary, statements
    )


def _explode_bags(bags: DataFrame) -> DataFrame:
    """Return one row per bag and ``word``, with its position (``place``), ``n_uses`` and the bag's other columns."""
    cells = bags.select("*", posexplode("words").alias("place", "word"))
    return cells.withColumn("n_uses", get("counts", col("place"))).drop(
        "words", "counts"
    )


def _compute_normalized_weights(
    bags: DataFrame, vocabulary: DataFrame, n_tasks: int
) -> DataFrame:
    """Explode indexed bags into matrix cells. Cells are shuffled only if the vocabulary is too large to broadcast."""
    can_broadcast = fits_broadcast(vocabulary.select("language", "word"))
    terms = broadcast(vocabulary) if can_broadcast else vocabulary

    def with_tfidf(cells: DataFrame) -> DataFrame:
        return lookup_join(cells, terms, ["language", "word"], "inner").withColumn(
            "weight", expr("n_uses * idf")
        )

    def repartition_by_range(df: DataFrame) -> DataFrame:
        return df.repartitionByRange(n_tasks, "language", "bag")

    sum_of_squares = F.sum(col("weight") ** 2)
    split_squared_norms = (
        with_tfidf(_explode_bags(bags.filter("NOT whole")))
        .groupBy("statement")
        .agg(sum_of_squares.alias("squares"))
    )
    split_squared_norms = materialize(split_squared_norms)
    if fits_broadcast(split_squared_norms.select("statement.*")):
        split_squared_norms = broadcast(split_squared_norms)
    bags = bags.join(split_squared_norms, "statement", "left")
    cells = _explode_bags(repartition_by_range(bags) if can_broadcast else bags)
    # Keep the wide statement key only on each bag's first cell to reduce sort and shuffle volume.
    cells = with_tfidf(
        cells.withColumn("statement", when(col("place") == 0, col("statement")))
    )
    bag_window = Window.partitionBy("language", "bag")
    final_cols = {
        "statement": first("statement", ignorenulls=True).over(bag_window),
        "weight": _normalize(
            col("weight"), sqrt(coalesce("squares", sum_of_squares.over(bag_window)))
        ),
    }
    matrix = (cells if can_broadcast else repartition_by_range(cells)).withColumns(
        final_cols
    )
    return matrix.select(
        "statement.*", "language", "word", "term_no", "n_uses", "weight"
    )


def compute_profile_similarities(df: DataFrame) -> DataFrame:
    """Compute the cosine similarity of TF-IDF word profiles for each pair of files within a language and year.

    IDF is computed over all of a language's profiles across all years. Only files with the same language and
    year are paired, so the work per word is bounded by the catalog size rather than the corpus size.
    """
    valid_rows = df.dropna(subset=["date", "language"])
    profile_cols = (
        lower("language").alias("language"),
        year("date").alias("year"),
        "file_name",
    )
    tokens = valid_rows.select(*profile_cols, "text").withColumn(
        "word", explode(words("text"))
    )
    term_freqs = materialize(tokens.groupBy(*PROFILE_KEY, "word").count())
    profile_counts = (
        term_freqs.select(*PROFILE_KEY)
        .distinct()
        .groupBy("language")
        .agg(count("*").alias("n_profiles"))
    )
    doc_freqs = lookup_join(
        term_freqs.groupBy("language", "word").agg(count("*").alias("n_having")),
        profile_counts,
        ["language"],
    )
    weight = col("count") * log(col("n_profiles") / col("n_having"))
    weights = materialize(
        lookup_join(term_freqs, doc_freqs, ["language", "word"]).select(
            *PROFILE_KEY, "word", weight.alias("value")
        )
    )

    def join_file_pairs(values: DataFrame, *extra_keys: str) -> DataFrame:
        left, right = (
            values.withColumnsRenamed({"file_name": f"file_{side}", "value": side})
            for side in "ab"
        )
        return left.join(right, ["language", "year", *extra_keys]).filter(
            "file_a < file_b"
        )

    pair_cols = ["language", "year", "file_a", "file_b"]
    dot_products = (
        join_file_pairs(weights, "word")
        .groupBy(*pair_cols)
        .agg(count("*").alias("n"), F.sum(expr("a * b")).alias("dot"))
    )
    norms = weights.groupBy(*PROFILE_KEY).agg(
        sqrt(F.sum(col("value") ** 2)).alias("value")
    )
    return (
        join_file_pairs(norms)
        .join(dot_products, pair_cols, "left")
        .select(
            *pair_cols,
            coalesce("n", lit(0)).alias("n_shared_words"),
            _normalize(col("dot"), expr("a * b")).alias("similarity"),
        )
    )
