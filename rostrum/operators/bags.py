"""Bag-of-words representation of statements: distinct words and their counts, stored as arrays in one row.

One row per (statement, word) would repeat the URL for every word and be many times larger than the text. Texts and
bags are shuffled instead, with the partition count scaled to the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from rostrum.functions.text import words
from rostrum.operators.skew import fits_broadcast, compute_num_tasks
from rostrum.schema import STATEMENT_KEY
from rostrum.sources.workspace import materialize_observing

# Statements above this size have their words counted across multiple tasks and split into several bags.
TEXT_BYTES_PER_BAG = 2**20

TEXT_BYTES_PER_TASK = 2**24


def statement() -> Column:
    """Return the statement key as a struct, which makes joins on it null-safe."""
    return struct(*STATEMENT_KEY).alias("statement")


def build_word_bags(rows: DataFrame) -> DataFrame:
    """Return parallel ``words`` and ``counts`` arrays for each ``statement`` with at least one word.

    Most statements fit in one bag, flagged ``whole``. Very long ones are split into bags with disjoint sets of words.
    """
    texts = rows.dropna(subset=["url", "text"]).select(statement(), "text")
    sizes = texts.groupBy("statement").agg(F.sum(octet_length("text")).alias("n_bytes"))
    sizes, metrics = materialize_observing(
        sizes, total=F.sum("n_bytes"), longest=F.max("n_bytes")
    )
    n_partitions = compute_num_tasks(
        rows.sparkSession, metrics["total"] or 0, TEXT_BYTES_PER_TASK
    )
    if (metrics["longest"] or 0) <= TEXT_BYTES_PER_BAG:
        return _build_whole_bags(texts, n_partitions)
    oversized = sizes.filter(col("n_bytes") > TEXT_BYTES_PER_BAG)
    if fits_broadcast(oversized.select("statement.*")):
        oversized = broadcast(oversized)
    whole_bags = _build_whole_bags(
        texts.join(oversized, "statement", "left_anti"), n_partitions
    )
    return whole_bags.unionByName(
        _build_split_bags(texts.join(oversized, "statement"), n_partitions)
    )


def _build_whole_bags(texts: DataFrame, n_partitions: int) -> DataFrame:
    """Build one bag per statement by collecting its texts, then sorting and run-length encoding the words."""
    grouped = (
        texts.repartition(n_partitions, "statement")
        .groupBy("statement")
        .agg(collect_list("text").alias("texts"))
    )
    # Exploding a single-element array stops the optimizer from inlining and recomputing the expression at each use.
    sorted_words = explode(array(sort_array(words(array_join("texts", " ")))))
    tokenized = grouped.select("statement", sorted_words.alias("spoken")).filter(
        size("spoken") > 0
    )
    positions = sequence(lit(1), size("spoken"))
    run_ends = F.filter(
        positions, lambda pos: ~get("spoken", pos - 1).eqNullSafe(get("spoken", pos))
    )
    counts = transform(
        "ends",
        lambda end, i: (end - coalesce(get("ends", i - 1), lit(0))).cast("bigint"),
    )
    distinct_words = transform("ends", lambda end: get("spoken", end - 1))
    runs = tokenized.withColumn("ends", run_ends)
    return runs.select(
        "statement",
        lit(True).alias("whole"),
        distinct_words.alias("words"),
        counts.alias("counts"),
    )


def _build_split_bags(texts: DataFrame, n_partitions: int) -> DataFrame:
    """Count words with map-side aggregation, then hash-partition them into a number of bags based on ``n_bytes``."""
    bucket = pmod(
        xxhash64("word"), expr(f"n_bytes div {TEXT_BYTES_PER_BAG} + 1")
    ).alias("part")
    tokens = texts.select("statement", "n_bytes", explode(words("text")).alias("word"))
    word_counts = (
        tokens.groupBy("statement", bucket, "word")
        .count()
        .repartition(n_partitions, "statement", "part")
    )
    bags = word_counts.groupBy("statement", "part").agg(
        collect_list(struct("word", "count")).alias("cells")
    )
    return bags.selectExpr(
        "statement", "false AS whole", "cells.word AS words", "cells.count AS counts"
    )
