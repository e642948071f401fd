"""A quality classifier that combines a document's text features with a prior for its site.

For each defect, such as low quality or toxicity, a logistic regression on style features and marker words gives a
document's log-likelihood ratio. The predicted probabilities are aggregated over the whole corpus to fit a hierarchical
beta-binomial model: each host's rate is shrunk toward the corpus rate, and each path's toward its host's. Shrinkage
strength is estimated from the variance between hosts and between paths, so a site with few documents stays close to
its parent's rate. A document's prior is leave-one-out, and its posterior odds are its prior odds times its likelihood
ratio.

Only the regression is fitted on a sample. Site statistics are partially aggregated before the shuffle, and broadcast
if their measured size allows. Otherwise they are joined in a way that lets adaptive query execution split a skewed
host. The join runs after the texts are scored, so the text column is shuffled only if the caller keeps it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    exp,
    explode,
    first,
    from_json,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract,
    struct,
    try_parse_url,
    xxhash64,
)

from rostrum.llm.arrays import list_column, offsets_to_row_indices
from rostrum.llm.quality_features import (
    MARKER_BUCKETS,
    STYLE_FEATURES,
    extract_features,
)
from rostrum.llm.tasks import map_column
from rostrum.operators import skew
from rostrum.operators.skew import lookup_join
from rostrum.sources.workspace import (
    discard_materialized,
    materialize,
    materialize_observing,
)

MAX_EXAMPLES = 20_000

# A defect with fewer positive or negative examples than this cannot be learned and is never flagged.
MIN_EXAMPLES = 3

# Maximum number of marker words in each defect's regression; the most predictive in the training set are selected.
MARKERS_PER_DEFECT = 192

# A ridge penalty on the standardized style features, and a lasso penalty that drops redundant markers.
STYLE_PENALTY = 1.0
MARKER_PENALTY = 0.3
NEWTON_STEPS = 25

# Bounds on prior strength, as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1e6

_MIN_RATE = 1e-6

# Estimated broadcast hash table bytes per site (excluding its host and path strings) and per defect for its sums.
_BYTES_PER_SITE, _BYTES_PER_DEFECT = 192, 16


class DefectClassifier(NamedTuple):
    """Logistic regression for one defect. The intercept excludes ``base_rate``, the training set's positive rate."""

    base_rate: float
    intercept: float
    style_weights: np.ndarray
    markers: np.ndarray
    marker_weights: np.ndarray


class DefectPrior(NamedTuple):
    """A defect's corpus-wide rate, and the strengths of the host and path priors as pseudo-counts of documents."""

    rate: float
    host_strength: float
    path_strength: float


def url_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if the URL is malformed."""
    return lower(try_parse_url(url, lit("HOST")))


def url_section(url: Column | str) -> Column:
    """Return the first directory in a URL's path; empty for a top-level page and null if the URL is malformed."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


@dataclass(frozen=True)
class QualityModel:
    """Per-defect classifiers and priors, with materialized aggregates for each ``(host, path)`` and its host."""

    classifiers: Mapping[str, DefectClassifier]
    priors: Mapping[str, DefectPrior]
    sites: DataFrame
    site: tuple[Column, Column]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        defects: Mapping[str, Column],
        host: Column,
        path: Column,
        max_examples: int = MAX_EXAMPLES,
    ) -> QualityModel:
        """Fit on at most ``max_examples`` labelled documents sampled by hash, and compute site stats over all ``docs``.

        ``defects`` maps names to boolean conditions on ``labels``, which must have a ``doc_id``; ``host`` and ``path``
        are expressions on ``docs``. Null labels, and labels without a matching document or text, are ignored. Texts
        are deduplicated, and conflicting labels resolve to positive. A null host or path is treated as a regular
        site key. A model fitted on empty tables flags no defects.
        """
        classifiers = _fit_classifiers(docs, labels, defects, max_examples)
        site_keys = (
            host.cast("string").alias("host"),
            path.cast("string").alias("path"),
        )
        sites, priors = _aggregate_site_stats(
            docs.select(
                *site_keys, _log_likelihood_ratios(classifiers).alias("evidence")
            ),
            classifiers,
        )
        return cls(classifiers, priors, sites, site_keys)

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add ``<defect>_prior``, the posterior ``<defect>_score`` and a flag for each defect, plus a ``keep`` column.

        A defect is flagged when its score exceeds 0.5, and ``keep`` is true when a document has words and no flags.
        A null or blank text provides no evidence, so its score equals its prior. Unseen sites fall back to the
        corpus rate as their prior. Duplicate rows get identical results. Existing output columns are overwritten;
        other columns pass through.
        """
        scored = docs.select(
            struct("*").alias("row"),
            *self.site,
            _log_likelihood_ratios(self.classifiers).alias("evidence"),
        )
        joined = lookup_join(scored, self.sites, ["host", "path"])
        results = {}
        for index, (name, classifier) in enumerate(self.classifiers.items()):
            log_ratio = col("evidence")[index]
            prior = _site_prior(
                self.priors[name],
                index,
                _posterior_probability(log_ratio, lit(classifier.base_rate)),
            )
            score = F.round(
                _posterior_probability(coalesce(log_ratio, lit(0.0)), prior), 6
            )
            results |= {
                f"{name}_prior": F.round(prior, 6),
                f"{name}_score": score,
                name: score > 0.5,
            }
        results["keep"] = ~reduce(
            or_, (results[name] for name in self.classifiers), col("evidence").isNull()
        )
        passthrough_columns = (
            col("row").getField(name).alias(name)
            for name in docs.drop(*results).columns
        )
        return joined.select(
            *passthrough_columns,
            *(value.alias(name) for name, value in results.items()),
        )


def _posterior_probability(log_ratio: Column, prior: Column) -> Column:
    prior = least(greatest(prior, lit(_MIN_RATE)), lit(1 - _MIN_RATE))
    return 1 / (1 + exp(-log_ratio) * (1 - prior) / prior)


def _site_prior(prior: DefectPrior, index: int, doc_prob: Column) -> Column:
    """Return the path's posterior rate excluding this document, shrunk toward the host's excluding this path."""

    def shrink(total: Column, n: Column, prior_mean: Column, strength: float) -> Column:
        n = greatest(n, lit(0))
        return (least(greatest(total, lit(0.0)), n) + strength * prior_mean) / (
            n + strength
        )

    path_sum = col(f"path_sum_{index}")
    host_sum = col(f"host_sum_{index}")
    host_rate = shrink(
        host_sum - path_sum,
        col("host_n") - col("path_n"),
        lit(prior.rate),
        prior.host_strength,
    )
    n_other_docs = col("path_n") - doc_prob.isNotNull().cast("int")
    return shrink(
        path_sum - coalesce(doc_prob, lit(0.0)),
        n_other_docs,
        host_rate,
        prior.path_strength,
    )


def _aggregate_site_stats(
    scored: DataFrame, classifiers: Mapping[str, DefectClassifier]
) -> tuple[DataFrame, dict[str, DefectPrior]]:
    """Sum the probabilities by path and by host, and estimate each level's prior strength by analysis of variance."""
    indices = range(len(classifiers))
    probs = [
        _posterior_probability(col("evidence")[i], lit(clf.base_rate))
        for i, clf in enumerate(classifiers.values())
    ]
    paths = materialize(
        scored.filter(col("evidence").isNotNull())
        .groupBy("host", "path")
        .agg(
            count("*").cast("double").alias("path_n"),
            *(F.sum(probs[i]).alias(f"path_sum_{i}") for i in indices),
            *(F.sum(probs[i] ** 2).alias(f"squares_{i}") for i in indices),
        )
    )
    host_sums = (F.sum(f"path_sum_{i}").alias(f"host_sum_{i}") for i in indices)
    hosts = paths.groupBy("host").agg(F.sum("path_n").alias("host_n"), *host_sums)

    # Weight each path by its share of the host's documents, so one pass over the paths also yields host-level totals.
    n, host_n = col("path_n"), col("host_n")
    terms = {
        "n": n,
        "paths": lit(1),
        "hosts": n / host_n,
        "host_sizes": n * host_n,
        "path_sizes": n * n / host_n,
    }
    for i in indices:
        terms[f"sum_{i}"], terms[f"squares_{i}"] = col(f"path_sum_{i}"), col(
            f"squares_{i}"
        )
        terms[f"path_squares_{i}"] = col(f"path_sum_{i}") ** 2 / n
        terms[f"host_squares_{i}"] = (col(f"host_sum_{i}") / host_n) ** 2 * n
    # The hash table stores the host and path twice: in the join key and in the row.
    key_bytes = octet_length(concat_ws("", "host", "path"))
    terms["bytes"] = (
        2 * key_bytes + _BYTES_PER_SITE + _BYTES_PER_DEFECT * len(classifiers)
    )
    sums = {name: coalesce(F.sum(term), lit(0.0)) for name, term in terms.items()}
    sites, totals = materialize_observing(lookup_join(paths, hosts, ["host"]), **sums)
    discard_materialized(paths)
    priors = {
        name: _estimate_prior(totals, i, clf)
        for i, (name, clf) in enumerate(classifiers.items())
    }
    return (
        broadcast(sites) if totals["bytes"] <= skew.MAX_BROADCAST_BYTES else sites
    ), priors


def _estimate_prior(
    totals: Mapping[str, float], index: int, classifier: DefectClassifier
) -> DefectPrior:
    """Fit each level's beta prior by the method of moments, using between-group variance net of sampling noise."""
    n = totals["n"]
    n_paths = round(totals["paths"])
    n_hosts = round(totals["hosts"])
    total, squares, path_squares, host_squares = (
        totals[f"{name}_{index}"]
        for name in ("sum", "squares", "path_squares", "host_squares")
    )
    rate = (total + classifier.base_rate) / (n + 1)
    within_variance = (
        (squares - path_squares) / (n - n_paths) if n > n_paths else rate * (1 - rate)
    )
    path_variance = host_variance = 0.0
    if n_paths > n_hosts:
        excess = path_squares - host_squares - (n_paths - n_hosts) * within_variance
        path_variance = max(excess / (n - totals["path_sizes"]), 0.0)
    if n_hosts > 1:
        path_contribution = path_variance * totals["path_sizes"] * (1 - 1 / n_hosts)
        excess = (
            host_squares
            - total**2 / n
            - (n_hosts - 1) * within_variance
            - path_contribution
        )
        host_variance = excess / (n - totals["host_sizes"] / n)

    def estimate_strength(variance: float) -> float:
        return (
            min(max(rate * (1 - rate) / variance - 1, MIN_STRENGTH), MAX_STRENGTH)
            if variance > 0
            else MAX_STRENGTH
        )

    return DefectPrior(
        rate, estimate_strength(host_variance), estimate_strength(path_variance)
    )


def _fit_classifiers(
    docs: DataFrame, labels: DataFrame, defects: Mapping[str, Column], max_examples: int
) -> dict[str, DefectClassifier]:
    flags = [f"flag_{index}" for index in range(len(defects))]
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(*map(F.max, defects.values()))
        .toDF("doc_id", *flags)
    )
    # Drop labels from other corpora before sampling, so that they do not count toward the sample limit.
    doc_labels = doc_labels.dropna(how="all", subset=flags).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    features = map_column(
        "text",
        _extract_feature_structs,
        "struct<style: array<double>, markers: array<int>>",
    )
    examples = labelled.select(
        xxhash64("text").alias("digest"), *flags, features.alias("features")
    )
    examples = examples.filter(col("features").isNotNull()).groupBy("digest")
    examples, base_rates = materialize_observing(
        examples.agg(
            first("features").alias("features"),
            *(F.max(flag).alias(flag) for flag in flags),
        ),
        **{flag: coalesce(avg(col(flag).cast("double")), lit(0.0)) for flag in flags},
    )

    aggs = [
        struct(count_if(col(flag)).alias("hits"), count(flag).alias("n")).alias(flag)
        for flag in flags
    ]
    counts = (
        examples.select(explode("features.markers").alias("marker"), *flags)
        .groupBy("marker")
        .agg(*aggs)
    )
    counts = materialize(
        counts.filter(
            reduce(or_, (col(f"{flag}.hits") >= MIN_EXAMPLES for flag in flags))
        )
    )
    selected_markers = [
        _select_markers(counts, flag, base_rates[flag]) for flag in flags
    ]

    vocabulary = from_json(
        lit(str(np.concatenate(selected_markers).tolist())), "array<int>"
    )
    markers = array_intersect("features.markers", vocabulary).alias("markers")
    projected = examples.select("digest", *flags, "features.style", markers)
    sample = projected.orderBy("digest").limit(max_examples).toArrow()
    discard_materialized(examples, counts)
    return {
        name: _fit_classifier(sample.filter(sample[flag].is_valid()), flag, markers)
        for name, flag, markers in zip(defects, flags, selected_markers)
    }


def _select_markers(
    marker_counts: DataFrame, flag: str, base_rate: float
) -> np.ndarray:
    """Select the high-precision markers that best cover the positive examples, returned in ascending order."""
    hits = col(f"{flag}.hits")
    n = col(f"{flag}.n")
    candidates = marker_counts.filter(
        (hits >= MIN_EXAMPLES) & (hits >= n * (1 + 2 * base_rate) / 3)
    )
    top_markers = candidates.orderBy(desc(hits * hits / n), "marker").limit(
        MARKERS_PER_DEFECT
    )
    return np.sort(
        np.array(
            [row.marker for row in top_markers.select("marker").collect()], np.int64
        )
    )


def _fit_classifier(
    sample: pa.Table, flag: str, markers: np.ndarray
) -> DefectClassifier:
    """Fit a penalized logistic regression by Newton's method, approximating lasso with iteratively reweighted ridge."""
    targets = sample[flag].to_numpy().astype(float)
    if min(targets.sum(), len(targets) - targets.sum()) < MIN_EXAMPLES:
        return DefectClassifier(
            _MIN_RATE,
            0.0,
            np.zeros(len(STYLE_FEATURES)),
            markers,
            np.zeros(len(markers)),
        )
    style = (
        sample["style"].combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    )
    # Smooth the scale so that a small deviation in a near-constant feature does not become strong evidence.
    mean = style.mean(axis=0)
    scale = style.std(axis=0) + 0.02
    n_dense = 1 + len(STYLE_FEATURES)
    design = np.zeros((len(sample), n_dense + len(markers)), np.float32)
    design[:, 0], design[:, 1:n_dense] = 1, (style - mean) / scale
    marker_lists = sample["markers"].combine_chunks()
    row_indices = offsets_to_row_indices(marker_lists.offsets.to_numpy())
    marker_ids = marker_lists.flatten().to_numpy()
    is_selected = np.isin(marker_ids, markers)
    design[
        row_indices[is_selected],
        n_dense + np.searchsorted(markers, marker_ids[is_selected]),
    ] = 1

    base_rate = targets.mean()
    base_log_odds = np.log(base_rate / (1 - base_rate))
    weights = np.zeros(design.shape[1], np.float32)
    penalty = np.r_[
        1e-3, np.full(n_dense - 1, STYLE_PENALTY), np.full(len(markers), MARKER_PENALTY)
    ]
    for _ in range(NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        # The floor on the curvature keeps a step from overshooting when the classes are already well separated.
        weighted = design * np.sqrt(np.maximum(probs * (1 - probs), 1e-3))[:, None]
        gradient = design.T @ (targets - probs).astype(np.float32) - penalty * weights
        weights += np.linalg.solve(
            weighted.T @ weighted + np.diag(penalty), gradient
        ).astype(np.float32)
        penalty[n_dense:] = MARKER_PENALTY / (np.abs(weights[n_dense:]) + 0.05)
    style_weights = weights[1:n_dense] / scale
    intercept = float(weights[0] - mean @ style_weights - base_log_odds)
    return DefectClassifier(
        float(base_rate),
        intercept,
        style_weights,
        markers,
        weights[n_dense:].astype(float),
    )


def _extract_feature_structs(texts: pa.Array) -> pa.Array:
    features = extract_features(texts)
    pairs = np.unique(features.marker_texts * MARKER_BUCKETS + features.markers)
    offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) * MARKER_BUCKETS)
    style = list_column(
        features.style.ravel(), np.arange(len(texts) + 1) * len(STYLE_FEATURES)
    )
    markers = list_column((pairs % MARKER_BUCKETS).astype(np.int32), offsets)
    return pa.StructArray.from_arrays(
        [style, markers], ["style", "markers"], mask=pa.array(~features.has_words)
    )


def _log_likelihood_ratios(classifiers: Mapping[str, DefectClassifier]) -> Column:
    """Return each text's log-likelihood ratio per defect, or null if the text has no words."""
    return map_column(
        "text", partial(_score_texts, list(classifiers.values())), "array<double>"
    )


def _score_texts(classifiers: list[DefectClassifier], texts: pa.Array) -> pa.Array:
    features = extract_features(texts)
    in_vocab = np.isin(
        features.markers,
        np.concatenate([clf.markers for clf in classifiers]),
        kind="table",
    )
    rows, markers = np.divmod(
        np.unique(
            features.marker_texts[in_vocab] * MARKER_BUCKETS
            + features.markers[in_vocab]
        ),
        MARKER_BUCKETS,
    )
    log_ratios = np.empty((len(texts), len(classifiers)))
    for index, clf in enumerate(classifiers):
        mask = np.isin(markers, clf.markers)
        scores = np.bincount(
            rows[mask],
            clf.marker_weights[np.searchsorted(clf.markers, markers[mask])],
            len(texts),
        )
        log_ratios[:, index] = (
            clf.intercept + features.style @ clf.style_weights + scores
        )
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(classifiers)
    return pa.ListArray.from_arrays(
        offsets, log_ratios.ravel(), mask=pa.array(~features.has_words)
    )
