"""Approximate aggregations and sampling: single-pass results with bounded size and known error."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    floor,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    length,
    lit,
    lower,
    percentile_approx,
    when,
    xxhash64,
    year,
)

from rostrum.functions.text import words
from rostrum.operators.skew import top_per_key
from rostrum.schema import STATEMENT_KEY

# 2**14 HyperLogLog buckets: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# With this many counters per language, the error in a word's count is below 0.03% of the total word count.
MAX_TRACKED_WORDS = 10_000


def build_url_sketches(df: DataFrame) -> DataFrame:
    """Return the row count and a mergeable HyperLogLog ``sketch`` of distinct URLs per version and file."""
    # Hash the URLs first because sketches ignore empty strings.
    url_hash = when(col("url").isNotNull(), xxhash64("url"))
    return df.groupBy("version", "file_name").agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(url_hash, SKETCH_PRECISION).alias("sketch"),
    )


def estimate_statement_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct URLs at each level of the version/file cube from :func:`build_url_sketches` output."""
    cube = sketches.cube("version", "file_name").agg(
        get(lit(["cell", "version", "file", "all"]), grouping_id().cast("int")).alias(
            "level"
        ),
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_statements"),
    )
    filled = cube.fillna({"version": "", "file_name": ""})
    return filled.select("level", "version", "file_name", "n_rows", "approx_statements")


def estimate_length_quantiles(df: DataFrame) -> DataFrame:
    """Return the text count, maximum length and approximate length quantiles per version and file."""
    lengths = df.filter(col("text").isNotNull()).select(
        "version", "file_name", length("text").alias("length")
    )
    file_stats = lengths.groupBy("version", "file_name").agg(
        count("*").alias("n_texts"),
        F.max("length").alias("max_length"),
        percentile_approx("length", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_cols = {
        name: col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return file_stats.withColumns(quantile_cols).drop("quantiles")


def find_frequent_words(df: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return words with a frequency of at least ``min_share`` in their language, possibly with some up to 10% below it.

    Each task keeps a frequent-items sketch per language, so the vocabulary is never shuffled.
    """
    threshold = 0.9 * min_share
    max_tracked = max(MAX_TRACKED_WORDS, math.ceil(50 / min_share))
    tokens = df.filter(col("language").isNotNull()).select(
        lower("language").alias("language"), explode(words("text")).alias("word")
    )
    top_k = call_function(
        "approx_top_k", col("word"), lit(math.ceil(2 / threshold)), lit(max_tracked)
    )
    language_stats = tokens.groupBy("language").agg(
        count("*").alias("n_words"), top_k.alias("leaders")
    )
    candidates = language_stats.select(
        "language", "n_words", inline("leaders").alias("word", "approx_count")
    )
    frequent_words = candidates.filter(
        col("approx_count") >= threshold * col("n_words")
    )
    return frequent_words.select("language", "word", "n_words", "approx_count")


def stratified_sample(df: DataFrame, per_stratum: int = 10, seed: int = 0) -> DataFrame:
    """Sample up to ``per_stratum`` statements per file and decade, each with its sampling ``weight``.

    Statements are ranked by a seeded hash of their key, so the sample is deterministic for a given input and seed.
    """
    stratum_cols = ["file_name", "decade"]
    decade = (floor(year(F.min("date")) / 10) * 10).cast("int").alias("decade")
    statements = df.dropna(subset=["url", "date"]).groupBy(*STATEMENT_KEY).agg(decade)
    stratum_sizes = statements.groupBy(*stratum_cols).agg(
        count("*").alias("stratum_size")
    )
    sampled = top_per_key(
        statements,
        stratum_cols,
        [xxhash64(lit(seed), *STATEMENT_KEY), "url"],
        per_stratum,
        "draw",
    )
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return sampled.join(stratum_sizes, stratum_cols).select(
        *STATEMENT_KEY, "decade", "stratum_size", weight.alias("weight")
    )
