"""Estimate the positions of a country's executives on a latent scale by correspondence analysis of word counts.

The scale is the axis along which their vocabularies differ most; it closely approximates the Poisson scaling
model (Lowe, "Understanding Wordscores", 2008). Each file and language has its own scale, with mean 0 and variance
1 over its words, so positions are only comparable within a scale. The sign is chosen so that the earliest executive
is on the negative side.

A word's score is the mean position of the executives who use it, and an executive's position is the mean score of
their words (reciprocal averaging). Both means are joins and aggregations over ``(executive, word, count)``, iterated
on a block of vectors until the leading one converges. All executives are included, with no pairwise comparisons.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    flatten,
    greatest,
    lit,
    median,
    min_by,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
    xxhash64,
    zip_with,
)

from rostrum.functions.text import terms, normalize_label
from rostrum.models.vectors import random_vector, sum_vectors
from rostrum.operators.skew import lookup_join
from rostrum.sources.workspace import (
    run_concurrently,
    discard_materialized,
    materialize,
    materialize_counting,
)

SCALE_KEY = ["file_name", "language"]
SPEAKER_KEY = [*SCALE_KEY, "executive"]
WORD_KEY = ["term", *SCALE_KEY]

# Block size. Scales with at most N_DIRECTIONS + 1 executives converge in one iteration; larger ones take a few.
N_DIRECTIONS = 12

# A vector has converged when an iteration would change it by less than this fraction of its norm.
TOLERANCE = 1e-3

# Statements are hashed into this many folds. The variance between folds gives the standard error.
N_FOLDS = 32

# Standard normal quantile for a 95% confidence interval.
_Z_95 = 1.959964


def _shared_word_counts(counts: DataFrame, min_count: int) -> DataFrame:
    """Return each executive's ``count`` of words with multiple speakers and at least ``min_count`` uses in the scale."""
    speaker_counts = counts.groupBy("term", *SPEAKER_KEY).agg(
        F.sum("count").alias("count")
    )
    totals = speaker_counts.groupBy(*WORD_KEY).agg(
        count("*").alias("n_users"), F.sum("count").alias("total")
    )
    shared_words = totals.filter(
        (col("n_users") > 1) & (col("total") >= min_count)
    ).select(*WORD_KEY)
    return lookup_join(speaker_counts, shared_words, WORD_KEY, "inner")


def _reciprocal_average(counts: DataFrame, block: DataFrame) -> DataFrame:
    """Return each executive's ``x``, ``mass`` and ``y``, which is ``x`` averaged per word and then per executive."""
    weighted_mean = sum_vectors("x", N_DIRECTIONS, col("count"), F.sum("count"))
    word_means = (
        lookup_join(counts, block, SPEAKER_KEY, "inner")
        .groupBy(*WORD_KEY)
        .agg(weighted_mean.alias("x"))
    )
    speaker_means = (
        lookup_join(counts, word_means, WORD_KEY, "inner")
        .groupBy(*SPEAKER_KEY)
        .agg(weighted_mean.alias("y"), F.sum("count").alias("mass"))
    )
    return speaker_means.join(block.select(*SPEAKER_KEY, "x"), SPEAKER_KEY)


def _rayleigh_ritz_step(moments: Column) -> Column:
    """Run the Rayleigh-Ritz step for one scale, given the moments of ``(1, x, y)`` over its executives.

    Returns a struct of ``inertia`` (the leading eigenvalue), ``moving`` (true until its eigenvector converges) and
    ``mixing`` (the coefficients mapping ``(1, x, y)`` to each vector of the next block, by descending eigenvalue).
    """
    size, tolerance = N_DIRECTIONS, TOLERANCE

    def solve_scale(flat_moments: list[float]) -> tuple:
        raw_moments = np.reshape(flat_moments, (2 * size + 1, -1)) / flat_moments[0]
        covariance = (raw_moments - np.outer(raw_moments[0], raw_moments[0]))[1:, 1:]
        variances, axes = np.linalg.eigh(covariance[:size, :size])
        whitening = axes * np.where(
            variances > 1e-10, np.maximum(variances, 1e-10) ** -0.5, 0.0
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            whitening.T @ covariance[:size, size:] @ whitening
        )
        eigenvalues = eigenvalues[::-1]
        eigenvectors = whitening @ eigenvectors[:, ::-1]
        eigenvectors = eigenvectors * np.where(
            eigenvalues > 1e-9, 1 / np.maximum(eigenvalues, 1e-9), 0.0
        )
        is_unconverged = (
            eigenvectors[:, 0] @ covariance[size:, size:] @ eigenvectors[:, 0] - 1
            > tolerance**2
        )
        mixing = np.vstack(
            [
                -raw_moments[0, size + 1 :] @ eigenvectors,
                np.zeros((size, size)),
                eigenvectors,
            ]
        )
        return float(eigenvalues[0]), bool(is_unconverged), mixing.T.tolist()

    def solve_batch(batch: pa.Array) -> pa.Array:
        fields = {
            "inertia": pa.float64(),
            "moving": pa.bool_(),
            "mixing": pa.list_(pa.list_(pa.float64())),
        }
        return pa.array(map(solve_scale, batch.to_pylist()), pa.struct(fields))

    return_type = (
        "struct<inertia: double, moving: boolean, mixing: array<array<double>>>"
    )
    return arrow_udf(solve_batch, return_type).asNondeterministic()(moments)


def _update_block(averaged: DataFrame) -> DataFrame:
    """Return each executive's updated ``x``, with the scale's ``inertia`` and ``moving`` (not converged) flag."""
    augmented = averaged.withColumn("z", concat(array(lit(1.0)), "x", "y"))
    outer_product = flatten(
        transform("z", lambda a: transform("z", lambda b: col("mass") * a * b))
    )
    entries = (
        augmented.select(*SCALE_KEY, posexplode(outer_product))
        .groupBy(*SCALE_KEY, "pos")
        .agg(F.sum("col").alias("moment"))
    )
    moments = entries.groupBy(*SCALE_KEY).agg(
        sort_array(collect_list(struct("pos", "moment"))).alias("cells")
    )
    solutions = moments.select(
        *SCALE_KEY, _rayleigh_ritz_step(col("cells.moment")).alias("best")
    ).select(*SCALE_KEY, "best.*")

    def apply_weights(weights: Column) -> Column:
        return aggregate(
            zip_with("z", weights, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
        )

    return lookup_join(augmented, solutions, SCALE_KEY).select(
        *SPEAKER_KEY, transform("mixing", apply_weights).alias("x"), "inertia", "moving"
    )


def _leading_axis(counts: DataFrame) -> DataFrame:
    """Compute each executive's ``position`` and their scale's ``inertia``. Converged scales skip later iterations."""
    block = (
        counts.select(*SPEAKER_KEY)
        .distinct()
        .withColumn("x", random_vector(N_DIRECTIONS, "executive"))
    )
    state, n_unconverged = None, 1
    while n_unconverged:
        averaged = materialize(_reciprocal_average(counts, block))
        updated = _update_block(averaged)
        stale_tables = [averaged, state] if state else [averaged]
        state, n_unconverged = materialize_counting(
            updated.union(state.filter("not moving")) if state else updated,
            col("moving"),
        )
        discard_materialized(*stale_tables)
        block = state.filter("moving").select(*SPEAKER_KEY, "x")
    return state.filter(col("inertia") > 1e-9).select(
        *SPEAKER_KEY, col("x")[0].alias("position"), "inertia"
    )


def _word_scores(counts: DataFrame, axis: DataFrame, speakers: DataFrame) -> DataFrame:
    """Compute each word's ``score`` per scale: the weighted mean position of its speakers, divided by the inertia."""
    date_order = struct(col("median_date").isNull(), "median_date", "executive")
    earliest = (
        axis.join(speakers, SPEAKER_KEY)
        .groupBy(*SCALE_KEY)
        .agg(min_by("position", date_order).alias("earliest"))
    )
    scaled_position = (
        when(col("earliest") > 0, -1).otherwise(1) * col("position") / col("inertia")
    )
    scaled_axis = lookup_join(axis, earliest, SCALE_KEY).select(
        *SPEAKER_KEY, scaled_position.alias("pull")
    )
    score = F.sum(col("count") * col("pull")) / F.sum("count")
    return (
        lookup_join(counts, scaled_axis, SPEAKER_KEY, "inner")
        .groupBy(*WORD_KEY)
        .agg(score.alias("score"))
    )


def _mean_scores(counts: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute each executive's ``position``, ``n_words``, ``n_folds`` and ``scatter`` (between-fold sum of squares)."""
    fold_totals = (
        lookup_join(counts, scores, WORD_KEY, "inner")
        .groupBy(*SPEAKER_KEY, "fold")
        .agg(
            F.sum(col("count") * col("score")).alias("total"), F.sum("count").alias("n")
        )
    )
    total, n = col("total"), col("n")
    sum_of_squares = greatest(
        F.sum(total**2 / n) - F.sum(total) ** 2 / F.sum(n), lit(0.0)
    )
    return fold_totals.groupBy(*SPEAKER_KEY).agg(
        (F.sum(total) / F.sum(n)).alias("position"),
        F.sum(n).alias("n_words"),
        count("*").alias("n_folds"),
        sum_of_squares.alias("scatter"),
    )


def _with_confidence_intervals(positions: DataFrame) -> DataFrame:
    """Replace ``scatter`` with a ``std_error`` and the confidence bounds ``lower`` and ``upper``.

    Variance estimates from only a few statements are unreliable, so the per-word variance is pooled across the scale.
    """
    pooled_variances = positions.groupBy(*SCALE_KEY).agg(
        try_divide(F.sum("scatter"), F.sum(col("n_folds") - 1)).alias("pooled")
    )
    position = col("position")
    std_error = sqrt(col("pooled") / col("n_words"))
    interval_columns = {
        "std_error": std_error,
        "lower": position - _Z_95 * std_error,
        "upper": position + _Z_95 * std_error,
    }
    return (
        lookup_join(positions, pooled_variances, SCALE_KEY)
        .withColumns(interval_columns)
        .drop("scatter", "pooled", "n_folds")
    )


def estimate_executive_positions(rows: DataFrame, min_count: int = 5) -> DataFrame:
    """Estimate a ``position``, standard error and 95% confidence interval per file, language and executive.

    A word is included if at least two executives use it and it occurs at least ``min_count`` times in total.
    Executives with few words get wide intervals, and those whose position cannot be estimated get nulls and a
    ``reason``. The standard error treats statements as independent and word scores as fixed; it is null if no executive
    on the scale has two statements. ``median_date`` orders executives chronologically. The texts are scanned once.
    """
    labels = [normalize_label(name).alias(name) for name in ("language", "executive")]
    valid_rows = rows.select("file_name", *labels, "url", "date", "text").dropna(
        subset=[*SPEAKER_KEY, "url"]
    )
    speakers = valid_rows.groupBy(*SPEAKER_KEY).agg(
        date_from_unix_date(median(unix_date("date")).cast("int")).alias("median_date"),
        count_distinct("url").alias("n_statements"),
    )
    fold = pmod(xxhash64("url"), lit(N_FOLDS)).alias("fold")
    tokens = valid_rows.select(*SPEAKER_KEY, fold, "text").withColumn(
        "term", explode(terms("text"))
    )
    tables = [speakers, tokens.groupBy("term", *SPEAKER_KEY, "fold").count()]
    speakers, counts = run_concurrently(rows.sparkSession, materialize, tables)

    shared_counts = materialize(_shared_word_counts(counts, min_count))
    positions = _with_confidence_intervals(
        materialize(
            _mean_scores(
                counts,
                _word_scores(shared_counts, _leading_axis(shared_counts), speakers),
            )
        )
    )
    scale_sizes = speakers.groupBy(*SCALE_KEY).agg(count("*").alias("n_executives"))
    reason = when(col("n_executives") == 1, "only_executive").otherwise(
        "no_telling_words"
    )
    all_speakers = lookup_join(speakers, scale_sizes, SCALE_KEY).join(
        positions, SPEAKER_KEY, "left"
    )
    return all_speakers.withColumn(
        "reason", when(col("position").isNull(), reason)
    ).drop("n_executives")
