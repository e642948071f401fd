"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Shingles are sorted by ascending frequency, and each text is indexed by a prefix of its set. The minimum prefix length
guarantees one shared shingle between similar texts. Each prefix is extended while the estimated cost decreases
(Wang, Li and Feng, 2012), and a pair is verified only if its prefix overlap is correspondingly larger.

Duplicate clusters are never expanded into all pairs. Exact duplicates are indexed once. To find connected components,
each text is first compared with one pivot, the most typical text in its prefix shingles' posting lists, which clusters
near duplicates with one verification per member. The full join then runs only between texts still in different
components, so no edge that could change a component is missed. Frequent shingles are salted into cells to limit skew.

Texts of similar size that share a passage but have too many unique shingles to match never become candidates.
Shingles with similar posting lists are bundled under one join key, with one bit per shingle, so that long, similar
texts do not produce a joined row for every shingle they share.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from rostrum.llm import shingles
from rostrum.llm.arrays import matrix_to_binary_column, flatten_bytes
from rostrum.llm.components import connected_components
from rostrum.llm.copies import find_exact_duplicates, text_digest
from rostrum.llm.tasks import (
    map_batches,
    map_column,
    map_columns,
    map_shards,
    num_partitions_for,
    iter_slices,
)
from rostrum.operators.bloom import BloomFilter, bloom_anti_join
from rostrum.operators.skew import lookup_join
from rostrum.sources.workspace import (
    discard_materialized,
    materialize,
    materialize_counting,
)

DEFAULT_SHINGLE_WORDS = 5
DEFAULT_THRESHOLD = 0.8

# Shingle frequencies are estimated over all texts with 2**SKETCH_BITS counters, broadcast as one byte each. The
# resulting shingle order affects only the cost of the join, never its result.
SKETCH_BITS = 20
_SKETCH_SLICES = 16
_SKETCHES_PER_GROUP = 128

# Target number of texts per cell (salt bucket) of a frequent shingle.
TEXTS_PER_CELL = 1024

# One key per bit of a 64-bit mask.
_KEYS_PER_BUNDLE = 64

# Set sizes are bucketed into bands by this many leading bits.
_BAND_BITS = 4

# Sentinel root for a shingle's largest component. Sorts before every other root.
_LARGEST = -(2**62)

# Target rows per task when writing narrow tables.
_ROWS_PER_TASK = 100_000


class JaccardJoin:
    """Similarity index over ``docs``. Two texts match if their Jaccard similarity is at least ``threshold``.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased. A text's shingle set holds its distinct n-grams
    of ``shingle_words`` words or, if it has fewer, its whole word sequence. Null and blank texts have empty sets and
    match nothing. Every row is a document, so duplicate rows match each other; a null ``doc_id`` sorts last.
    Other columns are preserved for ``survivors`` and otherwise ignored. Empty input produces empty results.

    The documents are materialized once, and text is shuffled only for pairs that reach verification.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = DEFAULT_SHINGLE_WORDS,
        threshold: float = DEFAULT_THRESHOLD,
        sketch_bits: int = SKETCH_BITS,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "threshold must lie in (0, 1] and shingle_words be at least 1"
            )
        self._n_words = shingle_words
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        docs_with_ids = docs.select(
            monotonically_increasing_id().alias("node"), struct("*").alias("row")
        )
        self._docs, self._n_docs = materialize_counting(docs_with_ids)
        self._profiles = materialize(self._profile(sketch_bits))
        duplicates = find_exact_duplicates(
            self._profiles.filter("size > 0"),
            struct(col("doc_id").isNull(), "doc_id", "node"),
        )
        self._copies, self._n_copies = materialize_counting(self._narrow(duplicates))
        self._postings = materialize(self._shared_postings())
        self._stored = [self._profiles, self._copies, self._postings]

    def components(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's minimum id)."""
        members = self._members(self._roots)
        component_ids = members.groupBy("root").agg(
            F.min("doc_id").alias("component_id")
        )
        return lookup_join(members, component_ids, ["root"]).select(
            "doc_id", col("size").alias("n_shingles"), "component_id"
        )

    def survivors(self) -> DataFrame:
        """Remove near duplicates from the input, keeping one row with the minimum ``doc_id`` per component.

        The result reads only the materialized documents, so it remains valid after ``release(keep_documents=True)``.
        """
        members = self._members(self._roots)
        sort_key = struct(col("doc_id").isNull(), "doc_id", "digest", "node")
        representatives = members.groupBy("root").agg(
            min_by("node", sort_key).alias("kept")
        )
        duplicates = (
            lookup_join(members, representatives, ["root"])
            .filter(col("node") != col("kept"))
            .select("node")
        )
        duplicates, n_duplicates = materialize_counting(self._narrow(duplicates))
        return bloom_anti_join(self._docs, duplicates, "node", n_duplicates).select(
            "row.*"
        )

    def classes(self) -> DataFrame:
        """Map each ``doc_id`` to the ``representative_id`` used in ``pairs`` for all exact duplicates of its text."""
        representative_ids = self._profiles.select(
            col("node").alias("root"), col("doc_id").alias("representative_id")
        )
        members = self._members(self._copies.toDF("node", "root"))
        return members.join(representative_ids, "root").select(
            "doc_id", "representative_id"
        )

    def pairs(self) -> DataFrame:
        """Return each matching pair of distinct texts once: ``doc_id``, ``other_id``, ``n_shared`` and ``n_union``.

        Unlike ``components``, the output size, and therefore the cost, is quadratic in near-duplicate cluster size.
        """
        doc_ids = self._profiles.select("node", "doc_id")
        edges_with_ids = self._all_links.join(doc_ids, "node").join(
            doc_ids.toDF("other", "other_id"), "other"
        )
        return edges_with_ids.select("doc_id", "other_id", "n_shared", "n_union")

    def link_counts(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_links``, how many other documents it matches, including exact duplicates."""
        members = self._members(self._copies.toDF("node", "root"))
        weights = members.groupBy("root").agg(count("*").alias("weight"))
        edges = self._all_links.select("node", "other")
        symmetric_edges = edges.union(edges.select("other", "node")).toDF(
            "linked", "root"
        )
        neighbor_weights = lookup_join(symmetric_edges, weights, ["root"]).select(
            col("linked").alias("root"), "weight"
        )
        totals = (
            neighbor_weights.union(weights)
            .groupBy("root")
            .agg((F.sum("weight") - 1).alias("n_links"))
        )
        return lookup_join(members, totals, ["root"]).select("doc_id", "n_links")

    def release(self, keep_documents: bool = False) -> None:
        """Discard the intermediate tables. Call this last, after the results have been materialized."""
        discard_materialized(*self._stored, *([] if keep_documents else [self._docs]))

    def _narrow(self, rows: DataFrame) -> DataFrame:
        """Coalesce a narrow table with at most one row per document to avoid many small tasks."""
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        return rows.coalesce(
            max(parallelism, num_partitions_for(self._n_docs, _ROWS_PER_TASK))
        )

    def _profile(self, sketch_bits: int) -> DataFrame:
        texts = self._docs.select("node", "row.doc_id", "row.text")
        counters = _count_shingles(texts.select("text"), self._n_words, 2**sketch_bits)
        broadcast_classes = texts.sparkSession.sparkContext.broadcast(
            shingles.frequency_classes(counters)
        )
        profile_fn = partial(
            shingles.profile_texts, n_words=self._n_words, threshold=self._threshold
        )
        profile = map_column(
            "text",
            lambda values: profile_fn(values, classes=broadcast_classes.value),
            shingles.PROFILE_TYPE,
        )
        profiles = texts.select(
            "node",
            "doc_id",
            text_digest("text").alias("digest"),
            profile.alias("profile"),
        )
        return profiles.select("node", "doc_id", "digest", "profile.*")

    def _shared_postings(self) -> DataFrame:
        """Return ``(key, node, commonness)`` postings for prefix shingles that may be shared. Most are pruned."""
        distinct_profiles = bloom_anti_join(
            self._profiles, self._copies, "node", self._n_copies
        )
        postings = distinct_profiles.select(
            "node", "commonness", explode("prefix").alias("key")
        )
        n_cells = expr(
            f"shiftleft(1L, cast(shiftright(key, {shingles.HASH_BITS}) as int)) div {TEXTS_PER_CELL} + 1"
        )
        cell_size = count("*").over(
            Window.partitionBy(col("key") + pmod(xxhash64("node"), n_cells))
        )
        return (
            postings.withColumn("n", cell_size)
            .filter((col("n") > 1) | (n_cells > 1))
            .drop("n")
        )

    @cached_property
    def _roots(self) -> DataFrame:
        """``(node, root)`` for every document that is not the root of its component."""
        pivot_edges, n_pivot_edges = self._verify(self._pivot_candidates())
        pivot_roots, n_clustered = connected_components(pivot_edges, n_pivot_edges)
        cross_edges, n_cross_edges = self._verify(self._all_candidates(pivot_roots))
        edges = (
            pivot_roots.toDF("node", "other")
            .union(cross_edges.select("node", "other"))
            .union(self._copies)
        )
        roots, _ = connected_components(
            edges, n_clustered + n_cross_edges + self._n_copies
        )
        discard_materialized(pivot_edges, pivot_roots, cross_edges)
        self._stored.append(roots)
        return roots

    def _members(self, roots: DataFrame) -> DataFrame:
        members = self._profiles.select("node", "doc_id", "digest", "size").join(
            roots, "node", "left"
        )
        return members.withColumn("root", coalesce("root", "node"))

    @cached_property
    def _all_links(self) -> DataFrame:
        edges, _ = self._verify(
            self._all_candidates(self._copies.limit(0).toDF("node", "root"))
        )
        self._stored.append(edges)
        return edges

    def _outlines(self) -> DataFrame:
        """Return each text's summary for candidate filtering: set size, suffix length and bitmap."""
        suffix_length = (col("size") - col("prefix_length")).alias("omitted")
        bitmap_words = (
            col("bitmap")[index].alias(f"bits_{index}")
            for index in range(shingles.BITMAP_WORDS)
        )
        return self._profiles.select(
            "node", struct("size", suffix_length, *bitmap_words).alias("ours")
        )

    def _least_shared(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap that two sets of these sizes need to meet the threshold."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return call_function(
            "div",
            (size + other_size) * numerator + (numerator + denominator - 1),
            lit(numerator + denominator),
        )

    def _filters(self) -> tuple[Column, Column]:
        """Return the size and bitmap filter, and the minimum prefix overlap, for summaries ``ours`` and ``theirs``.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
        """
        size = col("ours.size")
        other_size = col("theirs.size")
        min_overlap = self._least_shared(size, other_size)
        hamming_distance = sum(
            expr(f"bit_count(ours.bits_{i} ^ theirs.bits_{i})")
            for i in range(shingles.BITMAP_WORDS)
        )
        can_match = (least(size, other_size) >= min_overlap) & (
            hamming_distance <= size + other_size - 2 * min_overlap
        )
        return can_match, min_overlap - greatest("ours.omitted", "theirs.omitted")

    def _pivot_candidates(self) -> DataFrame:
        """Pair each text with at most one pivot: the eligible one chosen for the most of its prefix shingles."""
        pivot = max_by("node", struct("commonness", -col("node")))
        pivots = self._postings.groupBy("key").agg(pivot.alias("other"))
        pairs = lookup_join(
            self._postings.drop("commonness"), pivots, ["key"], "inner"
        ).filter("node != other")
        pairs = pairs.groupBy("node", "other").agg(count("*").alias("matches"))
        pair_summaries = pairs.join(self._outlines(), "node").join(
            self._outlines().toDF("other", "theirs"), "other"
        )
        can_match, min_prefix_overlap = self._filters()
        candidates = pair_summaries.filter(
            can_match & (col("matches") >= min_prefix_overlap)
        )
        return self._narrow(
            candidates.groupBy("node").agg(
                max_by("other", struct("matches", "other")).alias("other")
            )
        )

    def _groups(self, roots: DataFrame) -> DataFrame:
        """Return the summary and ``root`` of each ``node`` with postings. Texts with the same root need no comparison.

        A text's ``reach`` is its posting count plus its suffix length. The overlap of two texts is bounded by the reach
        of the one whose prefix ends first. So texts in a size band whose reach is below the band's minimum overlap
        cannot match each other. They are treated as one component, with a negative root.
        """
        node_stats = (
            self._postings.groupBy("node")
            .count()
            .join(self._outlines(), "node")
            .join(roots, "node", "left")
        )
        size = col("ours.size")
        overlap_bound = col("count") + col("ours.omitted")
        band_start = size - size % expr(
            f"shiftleft(1L, greatest(length(bin(ours.size)) - {_BAND_BITS}, 0))"
        )
        root = coalesce(
            "root",
            when(overlap_bound < self._least_shared(size, band_start), -band_start),
            "node",
        )
        return node_stats.select(
            "node",
            root.alias("root"),
            col("ours").withField("reach", overlap_bound).alias("ours"),
        )

    def _all_candidates(self, roots: DataFrame) -> DataFrame:
        """Return all cross-component pairs with sufficient prefix overlap.

        For each shingle, only texts outside its largest component probe the index.
        """
        groups = materialize(self._groups(roots))
        self._stored.append(groups)
        postings = self._postings.select("key", "node").join(
            groups.select("node", "root"), "node"
        )
        bundled_postings = _bundle_cross_component_keys(postings).join(groups, "node")

        cells = explode(sequence(lit(0), col("n_cells") - 1)).alias("cell")
        probe_side = bundled_postings.filter("root != largest").select(
            "bundle", cells, "node", "root", "ours", "keys"
        )
        index_side = bundled_postings.select(
            "bundle",
            pmod(xxhash64("node"), "n_cells").alias("cell"),
            col("node").alias("other"),
            when(col("root") != col("largest"), col("root"))
            .otherwise(_LARGEST)
            .alias("other_root"),
            col("ours").alias("theirs"),
            col("keys").alias("other_keys"),
        )
        can_match, min_prefix_overlap = self._filters()
        min_overlap = self._least_shared(col("ours.size"), col("theirs.size"))
        can_match &= greatest("ours.reach", "theirs.reach") >= min_overlap
        n_shared_keys = expr("bit_count(keys & other_keys)")
        pairs = probe_side.join(index_side, ["bundle", "cell"]).filter(
            expr("other_root < root") & (n_shared_keys > 0) & can_match
        )
        # Normalize the pair order, since either text can be on the probe side depending on the bundle.
        pair_key = least("node", "other").alias("node"), greatest(
            "node", "other"
        ).alias("other")
        prefix_overlaps = pairs.groupBy(
            *pair_key, min_prefix_overlap.alias("needed")
        ).agg(F.sum(n_shared_keys).alias("matches"))
        return prefix_overlaps.filter("matches >= needed").select("node", "other")

    def _verify(self, candidates: DataFrame) -> tuple[DataFrame, int]:
        """Materialize and count the candidates that meet the threshold, adding ``n_shared`` and ``n_union``."""
        candidates, n_candidates = materialize_counting(candidates)
        node_filter = BloomFilter(
            candidates.select(explode(array("node", "other"))), 2 * n_candidates
        )
        texts = node_filter.passing(self._docs.select("node", "row.text"), "node")
        text_pairs = candidates.join(texts, "node").join(
            texts.toDF("other", "other_text"), "other"
        )
        compare_fn = partial(shingles.compare_texts, n_words=self._n_words)
        overlap = map_columns(
            ["text", "other_text"],
            compare_fn,
            "struct<n_shared: bigint, n_union: bigint>",
        )
        pair_overlaps = text_pairs.select(
            "node", "other", overlap.alias("overlap")
        ).select("node", "other", "overlap.*")
        numerator, denominator = self._threshold.as_integer_ratio()
        edges_and_count = materialize_counting(
            pair_overlaps.filter(
                col("n_shared") * denominator >= col("n_union") * numerator
            )
        )
        discard_materialized(candidates)
        return edges_and_count


def _bundle_cross_component_keys(postings: DataFrame) -> DataFrame:
    """Aggregate ``(key, node, root)`` postings into one row per ``bundle`` and ``node``, with a ``keys`` bitmask.

    Every key that spans multiple roots is assigned to one bundle. Keys in a bundle have the same ``largest`` root,
    ``n_cells`` and posting list MinHash, so the more texts two keys share, the more likely they are bundled together.
    """
    root_stats = postings.groupBy("key", "root").agg(
        count("*").alias("n"), F.min(xxhash64("node")).alias("first")
    )
    key_stats = root_stats.groupBy("key").agg(
        F.min("first").alias("first"),
        max_by("root", struct("n", "root")).alias("largest"),
        expr(f"sum(n) div {TEXTS_PER_CELL} + 1").alias("n_cells"),
        count("*").alias("n_roots"),
    )
    partition_cols = "first", "largest", "n_cells"
    key_index = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy("key")) - 1
    )
    ranked_keys = key_stats.filter("n_roots > 1").withColumn("place", key_index)
    bundle = (
        F.min("key")
        .over(
            Window.partitionBy(*partition_cols, expr(f"place div {_KEYS_PER_BUNDLE}"))
        )
        .alias("bundle")
    )
    bit = expr(f"shiftleft(1L, place % {_KEYS_PER_BUNDLE})").alias("bit")
    bundled = lookup_join(
        postings.drop("root"),
        ranked_keys.select("key", bundle, bit, "largest", "n_cells"),
        ["key"],
        "inner",
    )
    return bundled.groupBy("bundle", "largest", "n_cells", "node").agg(
        bit_or("bit").alias("keys")
    )


def _count_shingles(texts: DataFrame, n_words: int, n_counters: int) -> np.ndarray:
    """Estimate each shingle's document frequency using a fixed number of hash-indexed counters.

    Each task builds its own sketch. Sketches are sliced and tree-aggregated so that every group fits in one task.
    """

    def build_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(n_counters, np.int64)
        partition_id = None
        for batch in batches:
            partition_id = batch["task"][0].as_py()
            for row_slice in iter_slices(batch["text"]):
                np.add.at(
                    counters,
                    shingles.shingle_hashes(batch["text"][row_slice], n_words)[0]
                    & n_counters - 1,
                    1,
                )
        if partition_id is not None:
            shards = partition_id * _SKETCH_SLICES + np.arange(_SKETCH_SLICES)
            counts = matrix_to_binary_column(
                counters.astype("f4").reshape(_SKETCH_SLICES, -1)
            )
            yield pa.record_batch({"shard": shards, "counts": counts})

    def merge_sketches(sketches: pa.Table) -> pa.Table:
        counts = (
            flatten_bytes(sketches["counts"])[0].view("f4").reshape(len(sketches), -1)
        )
        return pa.table(
            {
                "shard": sketches["shard"][:1],
                "counts": matrix_to_binary_column(counts.sum(axis=0, keepdims=True)),
            }
        )

    schema = "shard bigint, counts binary"
    sketches = map_batches(
        texts.withColumn("task", spark_partition_id()), build_sketch, schema
    )
    n_sketches = texts.rdd.getNumPartitions()
    while n_sketches > 1:
        group = expr(f"shard div {_SKETCH_SLICES * _SKETCHES_PER_GROUP}")
        grouped = sketches.withColumn(
            "shard", group * _SKETCH_SLICES + col("shard") % _SKETCH_SLICES
        )
        sketches = map_shards(grouped, merge_sketches, schema)
        n_sketches = num_partitions_for(n_sketches, _SKETCHES_PER_GROUP)
    counters = np.zeros((_SKETCH_SLICES, n_counters // _SKETCH_SLICES))
    for shard, counts in sketches.collect():
        counters[shard % _SKETCH_SLICES] += np.frombuffer(counts, "f4")
    return counters.ravel()
