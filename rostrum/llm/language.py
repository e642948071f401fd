"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical k-means splits each
language's examples into a few clusters, so that different scripts, registers and genres get their own centroid. A text
is assigned the language of the centroid with the highest cosine similarity, and is rejected if that score is too low.
Short texts score low against every centroid, so the threshold is relative to the score of the language's training
examples of similar length.

Fitting uses a bounded sample per language. Prediction is a narrow transformation: the centroids are broadcast, so
there is no shuffle.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, struct, xxhash64

from rostrum.llm.arrays import (
    as_strings,
    list_column,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from rostrum.llm.tasks import map_column, map_shards
from rostrum.operators.skew import lookup_join, top_per_key
from rostrum.sources.workspace import discard_materialized, materialize_counting

UNDETERMINED = "und"

LONGEST_NGRAM = 4
FEATURE_BITS = 14
NUM_FEATURES = 2**FEATURE_BITS

MAX_EXAMPLES_PER_LANGUAGE = 1000
CENTROIDS_PER_LANGUAGE = 4
MIN_EXAMPLES_PER_CENTROID = 20
CLUSTERING_PASSES = 8

# Each centroid is 64 KiB, so this caps the broadcast model at 256 MiB.
MAX_CENTROIDS = 4096

# Reject a text whose cosine similarity is below this fraction of the typical score for its language and length.
MIN_TYPICAL_SCORE_RATIO = 0.5

# Padding between the texts in a batch, so that no n-gram spans two texts.
_PADDING = " " * (LONGEST_NGRAM - 1)
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], np.uint32
)

# Approximate memory overhead of a row's dense count vector, in equivalent bytes of input text.
_ROW_BYTES = 8 * 1024

# Hash n-grams in blocks of this many characters to bound the memory used for hashing very long texts.
_BLOCK_SIZE = 2**19

_SPARSE_VECTOR_TYPE = "struct<features: array<int>, counts: array<int>>"
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids, their language indices, and a per-language calibration curve of typical similarity by text length."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    centroid_languages: np.ndarray
    curves: list[tuple[list[float], list[float]]]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_examples_per_language: int = MAX_EXAMPLES_PER_LANGUAGE,
        centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
    ) -> LanguageModel:
        """Fit on ``text`` and ``lang``, sampling at most ``max_examples_per_language`` rows per language by hash.

        Rows with a null language, a null text or a text without letters are ignored. Texts are deduplicated within
        each language. Empty input produces a model with no languages.
        """
        valid = labelled.select(col("lang").cast("string"), "text").filter(
            col("lang").isNotNull()
        )
        valid = valid.filter(col("text").rlike(r"\p{L}")).withColumn(
            "digest", xxhash64("text")
        )
        sampled = _sample_by_digest(
            valid.select("lang", "digest").distinct(), max_examples_per_language
        )
        sampled, n_languages = materialize_counting(sampled, col("n") == 1)
        if n_languages * centroids_per_language > MAX_CENTROIDS:
            raise ValueError(
                f"{n_languages} languages need more than {MAX_CENTROIDS} centroids"
            )

        texts = valid.join(broadcast(sampled), ["lang", "digest"]).dropDuplicates(
            ["lang", "n"]
        )
        vector = map_column(
            "text", _sparse_counts, _SPARSE_VECTOR_TYPE, row_bytes=_ROW_BYTES
        ).alias("vector")
        examples, n_examples = materialize_counting(
            texts.select(col("lang").alias("shard"), "n", vector)
        )
        doc_frequency = np.zeros(NUM_FEATURES)
        for feature, count in (
            examples.select(explode("vector.features")).groupBy("col").count().collect()
        ):
            doc_frequency[feature] = count
        idf = (1 + np.log((1 + n_examples) / (1 + doc_frequency))).astype(np.float32)

        schema = (
            "lang string, centroids binary, sizes array<double>, cosines array<double>"
        )
        fitted = sorted(
            map_shards(
                examples, partial(_fit_language, idf, centroids_per_language), schema
            ).collect()
        )
        discard_materialized(sampled, examples)
        centroids = [
            np.frombuffer(row.centroids, np.float32).reshape(-1, NUM_FEATURES)
            for row in fitted
        ]
        return cls(
            [row.lang for row in fitted],
            idf,
            np.concatenate([np.zeros((0, NUM_FEATURES), np.float32), *centroids]),
            np.repeat(np.arange(len(fitted)), np.array(list(map(len, centroids)), int)),
            [(row.sizes, row.cosines) for row in fitted],
        )

    def identify(
        self, docs: DataFrame, min_score_ratio: float = MIN_TYPICAL_SCORE_RATIO
    ) -> DataFrame:
        """Add ``lang_pred``, its cosine ``score`` (0 to 1) and ``rejected``, based only on each row's full ``text``.

        Rejected texts still get their nearest language, with ties broken by language name. A text that is null or
        has no letters is rejected as ``und`` with score 0, as is every text if the model has no languages.
        Duplicate rows get identical results. Existing output columns are overwritten; other columns pass through.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        prediction = map_column(
            "row.text",
            lambda texts: broadcast_model.value._predict(texts, min_score_ratio),
            "struct<lang_pred: string, score: double, rejected: boolean>",
            row_bytes=_ROW_BYTES,
        )
        rows = docs.drop(*_PREDICTION_TYPE.names).select(struct("*").alias("row"))
        return rows.withColumn("prediction", prediction).select("row.*", "prediction.*")

    def _predict(self, texts: pa.Array, min_score_ratio: float) -> pa.Array:
        counts, has_letter = _count_ngrams(texts)
        valid_rows = np.flatnonzero(has_letter & bool(self.languages))
        language_ids = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        thresholds = np.ones(len(texts))
        if len(valid_rows):
            similarities = (
                _to_tfidf_vectors(counts[valid_rows], self.idf) @ self.centroids.T
            )
            language_ids[valid_rows] = self.centroid_languages[
                similarities.argmax(axis=1)
            ]
            scores[valid_rows] = (
                similarities.max(axis=1).astype(float).clip(0, 1).round(4)
            )
            sizes = np.sqrt(counts.sum(axis=1))
            for index in np.unique(language_ids[valid_rows]):
                mask = language_ids == index
                thresholds[mask] = min_score_ratio * np.interp(
                    sizes[mask], *self.curves[index]
                )
        names = pa.array(
            np.array([*self.languages, UNDETERMINED], object)[language_ids], pa.string()
        )
        return pa.StructArray.from_arrays(
            [names, scores, scores < thresholds], fields=list(_PREDICTION_TYPE)
        )


def _sample_by_digest(texts: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` lowest digests per language, with their 1-based rank in ``n``.

    Digests are uniformly distributed, so a language's row count gives a cutoff for pre-filtering. Even for the most
    frequent language, a single task then ranks only about three times ``limit`` rows.
    """
    counted = lookup_join(texts, texts.groupBy("lang").count(), ["lang"])
    expected_rank = (col("digest") / 2.0**64 + 0.5) * col("count")
    return top_per_key(
        counted.filter(expected_rank <= 3 * limit + 30).drop("count"),
        ["lang"],
        ["digest"],
        limit,
        "n",
    )


@cache
def _letter_codes() -> np.ndarray:
    """Build a code point lookup table: ``2 * lowercase + is_letter`` for letters and marks, 0 for everything else."""
    codes = np.zeros(sys.maxunicode + 1, np.uint32)
    for character in filter(str.isprintable, map(chr, range(len(codes)))):
        if (category := unicodedata.category(character)[0]) in "LM":
            codes[ord(character)] = 2 * ord(character.lower()[0]) + (category == "L")
    return codes


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram counts and whether it contains a letter. Non-word characters are treated as spaces."""
    padded = [
        _PADDING + unicodedata.normalize("NFC", text) for text in as_strings(texts)
    ]
    offsets = lengths_to_offsets(np.array(list(map(len, padded))))
    codes = _letter_codes().take(
        np.frombuffer("".join([*padded, _PADDING]).encode("utf-32-le"), "<u4")
    )
    row_starts = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, np.diff(offsets)
    )

    counts = np.zeros((len(texts), NUM_FEATURES), np.float32)
    for start in range(0, offsets[-1], _BLOCK_SIZE):
        rows = row_starts[start : start + _BLOCK_SIZE]
        flat_indices = np.empty((LONGEST_NGRAM, len(rows)), np.int64)
        hashes = np.zeros(len(rows), np.uint32)
        for char_offset in range(LONGEST_NGRAM):
            hashes = (
                hashes + codes[start + char_offset :][: len(rows)]
            ) * _HASH_MULTIPLIERS[char_offset]
            flat_indices[char_offset] = rows + (hashes >> 32 - FEATURE_BITS)
        counts += (
            np.bincount(flat_indices.ravel(), minlength=counts.size)
            .reshape(counts.shape)
            .astype(np.float32)
        )
    # Drop all-space n-grams, which hash to 0.
    counts[:, 0] = 0
    return counts, np.bitwise_or.reduceat(codes, offsets[:-1]) & 1 == 1


def _sparse_counts(texts: pa.Array) -> pa.Array:
    counts, _ = _count_ngrams(texts)
    rows, features = np.nonzero(counts)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    columns = (
        list_column(values.astype(np.int32), offsets)
        for values in (features, counts[rows, features])
    )
    return pa.StructArray.from_arrays(list(columns), ["features", "counts"])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix /= np.maximum(np.sqrt(np.einsum("ij,ij->i", matrix, matrix)), 1e-12)[:, None]
    return matrix


def _to_tfidf_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Convert counts to unit TF-IDF vectors in place. Square-root scaling stops a repeated word from dominating."""
    np.sqrt(counts, out=counts)
    counts *= idf
    return _normalize_rows(counts)


def _fit_language(idf: np.ndarray, max_centroids: int, examples: pa.Table) -> pa.Table:
    """Cluster one language's examples and compute their median nearest-centroid similarity by text length."""
    features, counts = examples.sort_by("n")["vector"].combine_chunks().flatten()
    vectors = np.zeros((len(examples), NUM_FEATURES), np.float32)
    vectors[
        offsets_to_row_indices(features.offsets.to_numpy()),
        features.flatten().to_numpy(),
    ] = counts.flatten().to_numpy()
    sizes = np.sqrt(vectors.sum(axis=1))
    vectors = _to_tfidf_vectors(vectors, idf)

    n_clusters = min(max_centroids, max(1, len(vectors) // MIN_EXAMPLES_PER_CENTROID))
    centroids = vectors[:n_clusters]
    for _ in range(CLUSTERING_PASSES):
        nonempty_clusters, assignments = np.unique(
            (vectors @ centroids.T).argmax(axis=1), return_inverse=True
        )
        membership = (assignments[:, None] == np.arange(len(nonempty_clusters))).astype(
            np.float32
        )
        sums = membership.T @ vectors
        centroids = _normalize_rows(sums.copy())

    # Leave-one-out: exclude each example from its own centroid, so that it scores like an unseen text.
    dot_products = vectors @ sums.T
    squared_norms = np.einsum("ij,ij->i", sums, sums) + membership * (
        1 - 2 * dot_products
    )
    similarities = (
        (dot_products - membership) / np.sqrt(np.maximum(squared_norms, 0.5))
    ).max(axis=1)
    size_buckets = np.log2(np.maximum(sizes, 1)).astype(int)
    curve = {
        name: [
            [
                0.0,
                *(
                    float(np.median(values[size_buckets == bucket]))
                    for bucket in np.unique(size_buckets)
                ),
            ]
        ]
        for name, values in (("sizes", sizes), ("cosines", similarities))
    }
    return pa.table(
        {"lang": examples["shard"][:1], "centroids": [centroids.tobytes()], **curve}
    )
