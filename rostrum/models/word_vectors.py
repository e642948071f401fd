"""Word vectors from latent semantic analysis: words that occur in the same statements get similar vectors.

The vectors come from the leading singular vectors of the statement-by-word matrix, scaled as in correspondence
analysis. They are computed by subspace iteration (Halko, Martinsson and Tropp, 2011), where each half-step is a join
and an aggregation over the matrix entries. Vectors stay in a table, so the vocabulary size is unbounded, and only
one square matrix of the vectors' dimension is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    struct,
    xxhash64,
    zip_with,
)

from rostrum.models.vectors import (
    gram_matrix,
    random_vector,
    sum_vectors,
    project_vector,
)
from rostrum.operators.skew import lookup_join, top_per_key
from rostrum.schema import STATEMENT_KEY
from rostrum.sources.filesystem import Folder, write_table
from rostrum.sources.workspace import discard_materialized, materialize

_MODEL_SCHEMA = "word string, n_uses bigint, vector array<double>"


@dataclass(frozen=True)
class WordVectors:
    """A fitted model: one row per ``word``, with its ``n_uses`` and its ``vector`` (unit length or all zeros)."""

    words: DataFrame

    @classmethod
    def fit(
        cls,
        counts: DataFrame,
        min_count: int = 5,
        dimension: int = 24,
        n_iterations: int = 3,
    ) -> WordVectors:
        """Fit a vector for every word that occurs at least ``min_count`` times in the statements' ``word_counts``."""
        vocabulary = counts.groupBy("word").agg(
            F.sum("count").alias("n_uses"), count("*").alias("n_statements")
        )
        vocabulary = materialize(vocabulary.filter(col("n_uses") >= min_count))
        occurrences = materialize(
            counts.select(xxhash64(*STATEMENT_KEY).alias("statement"), "word")
        )

        def average_vectors(df: DataFrame, key: str) -> DataFrame:
            return df.groupBy(key).agg(
                sum_vectors("vector", dimension, lit(1), count("*")).alias("vector")
            )

        vectors = vocabulary.select(
            "word", random_vector(dimension, "word").alias("vector")
        )
        stale_tables = []
        for _ in range(n_iterations):
            statement_vectors = average_vectors(
                lookup_join(
                    occurrences, vectors.select("word", "vector"), ["word"], "inner"
                ),
                "statement",
            )
            averaged = average_vectors(
                lookup_join(occurrences, statement_vectors, ["statement"], "inner"),
                "word",
            )
            averaged = materialize(averaged.join(vocabulary, "word"))
            discard_materialized(*stale_tables)
            mean, whitening, std_devs = _principal_axes(averaged, dimension)
            vectors = averaged.withColumn(
                "vector", project_vector("vector", mean, whitening)
            )
            stale_tables = [averaged]
        # High-variance axes capture topics and low-variance ones mostly noise, so weight each by sqrt(std dev).
        weighted_vector = project_vector(
            "vector", mean, whitening * np.sqrt(std_devs), unit=True
        )
        model = cls(
            materialize(
                averaged.select("word", "n_uses", weighted_vector.alias("vector"))
            )
        )
        discard_materialized(vocabulary, occurrences, averaged)
        return model

    def save(self, folder: Folder) -> None:
        """Write the model as one table."""
        write_table(self.words, folder)

    @classmethod
    def load(cls, folder: Folder) -> WordVectors:
        """Load a model written by :meth:`save`."""
        return cls(folder.spark.read.schema(_MODEL_SCHEMA).parquet(folder.path))

    def nearest(self, keywords: Sequence[str], n: int = 10) -> DataFrame:
        """Return the top ``n`` other words by cosine similarity for each in-vocabulary keyword, breaking ties by word."""
        keyword_vectors = self.words.filter(
            col("word").isin([keyword.lower() for keyword in keywords])
        )
        # There are few keywords, so attach them as a scalar subquery to avoid shuffling the vocabulary.
        queries = keyword_vectors.agg(
            collect_list(
                struct(col("word").alias("keyword"), col("vector").alias("probe"))
            )
        )
        pairs = self.words.withColumn("probes", queries.scalar()).select(
            "*", inline("probes")
        )
        cosine = aggregate(
            zip_with("vector", "probe", lambda a, b: a * b),
            lit(0.0),
            lambda acc, x: acc + x,
        )
        scored = pairs.filter("word != keyword").select(
            "keyword", "word", "n_uses", cosine.alias("similarity")
        )
        nearest_words = top_per_key(
            scored, ["keyword"], [desc("similarity"), "word"], n, "place"
        )
        return nearest_words.select("keyword", "place", "word", "n_uses", "similarity")


def _principal_axes(
    vectors: DataFrame, dimension: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vectors' mean, whitening matrix and per-axis standard deviations, weighted by ``n_statements``."""
    moments = gram_matrix(
        vectors, array_prepend("vector", 1.0), dimension + 1, col("n_statements")
    )
    moments /= max(moments[0, 0], 1.0)
    mean = moments[0, 1:]
    variances, axes = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
    std_devs = np.sqrt(np.where(variances > 1e-12, variances, 0.0))
    return (
        mean,
        np.divide(axes, std_devs, out=np.zeros_like(axes), where=std_devs > 0),
        std_devs,
    )
