"""Exact top-k inner product search using distributed histogram selection.

Queries and candidates are partitioned into blocks, and a task scores one block of each (a tile). The score matrix is
never shuffled. In each pass, tasks emit only a histogram of the scores in each query's current range. The merged
histogram identifies the bin containing the k-th highest score, which becomes the range for the next pass. Once every
range converges to a single threshold, a final pass emits the scores above it and only the ties that could still rank.

Integer scores make the result exact. With 256 bins, a range of 2**16 values takes two passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sqrt,
    transform,
    when,
)

from rostrum.llm.tasks import (
    arrow_schema,
    num_partitions_for,
    hash_to_shard,
    ship_library,
)
from rostrum.operators.skew import top_per_key
from rostrum.sources.workspace import (
    discard_materialized,
    materialize_counting,
    materialize_observing,
)

BINS = 256

# A task holds one block from each side and computes their scores in batches of about SCORES_PER_STRIP.
QUERIES_PER_BLOCK = 4096
CANDIDATES_PER_BLOCK = 8192
SCORES_PER_STRIP = 2**18

# Matrix multiplication is much faster with doubles, which are exact below the first bound. Ranges must fit in int64.
_EXACT_IN_DOUBLES = 2**52
MAX_SCORE = 2**61


def quantize(embedding: Column | str, scale: int = 64) -> Column:
    """Quantize each component x to floor(scale * x). Return null if the vector or a component is null or non-finite."""
    scaled = transform(embedding, lambda x: x.cast("double") * scale)
    is_finite = forall(scaled, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return when(is_finite, transform(scaled, lambda x: floor(x)))


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Return the ``k`` candidates with the highest inner product for each query, or all if there are fewer.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. The result has ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``, with ties broken by ascending ``vec_id``. With ``skip_own_id``,
    candidates with the same id as the query are excluded from its results.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Neither input is
    deduplicated: each candidate row is ranked and each query row gets its own results. If either input is empty, so
    is the result. Raises ``ValueError`` if the vectors are large enough for a score to exceed ``MAX_SCORE``.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    metrics = {"n": count("*"), "norm": coalesce(F.max("norm"), lit(0.0))}
    candidates, candidate_stats = materialize_observing(
        _prepare_vectors(candidates), **metrics
    )
    valid_queries, query_stats = materialize_observing(
        _prepare_vectors(queries), **metrics
    )
    if candidate_stats["norm"] * query_stats["norm"] > MAX_SCORE:
        raise ValueError(
            "The inner products of these vectors may not fit 64-bit integers; scale them down"
        )
    map_tiles = partial(
        _map_tiles,
        candidates.select("slot", "vec_id", "vector"),
        num_partitions_for(query_stats["n"], QUERIES_PER_BLOCK),
        num_partitions_for(candidate_stats["n"], CANDIDATES_PER_BLOCK),
    )

    # Scores are bounded by the product of the norms (Cauchy-Schwarz). The margin covers rounding error in the norms.
    bound = ceil(col("norm") * candidate_stats["norm"] * 1.000001)
    state = valid_queries.select(
        "slot", "vec_id", "vector", (-bound).alias("low"), bound.alias("high")
    )
    n_active = query_stats["n"]
    while n_active:
        histograms = map_tiles(
            state,
            partial(_build_score_histograms, k, skip_own_id),
            "slot bigint, bin bigint, n bigint",
        )
        next_state, n_active = materialize_counting(
            _narrow(state, histograms, k), col("low") < col("high")
        )
        discard_materialized(valid_queries, state)
        state = next_state

    tile_top_k = map_tiles(
        state,
        partial(_select_tile_top_k, k, skip_own_id),
        "slot bigint, query_id bigint, vec_id bigint, score bigint",
    )
    ranked = top_per_key(tile_top_k, ["slot"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    """Drop rows with nulls, then add the L2 norm and a unique ``slot`` to distinguish rows with the same id."""
    typed_rows = rows.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    valid_rows = typed_rows.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    return valid_rows.withColumns({"slot": monotonically_increasing_id(), "norm": norm})


def _map_tiles(
    candidates: DataFrame,
    n_query_blocks: int,
    n_candidate_blocks: int,
    queries: DataFrame,
    function: Callable[[pa.Table, pa.Table], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``function``, which yields integer columns, to every (query block, candidate block) pair."""
    ship_library(queries.sparkSession)
    output_schema = arrow_schema(schema)

    def explode_block_ids(n_blocks: int) -> Column:
        return explode(sequence(lit(0).cast("bigint"), lit(n_blocks - 1)))

    def process_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        chunks = (
            function(query_block, candidate_block.sort_by("vec_id"))
            if len(query_block) and len(candidate_block)
            else ()
        )
        return pa.Table.from_batches(
            [pa.record_batch(chunk, schema=output_schema) for chunk in chunks],
            output_schema,
        )

    # Hash on the slot so that duplicate vectors or ids are spread across all blocks.
    left = queries.withColumn("row", hash_to_shard(n_query_blocks, "slot")).withColumn(
        "column", explode_block_ids(n_candidate_blocks)
    )
    right = candidates.withColumn("row", explode_block_ids(n_query_blocks))
    right = right.withColumn("column", hash_to_shard(n_candidate_blocks, "slot"))
    # Tiles are small but expensive to compute, so set the partition count to stop AQE from coalescing them.
    n_tasks = min(2 * n_query_blocks * n_candidate_blocks, 2**20)
    left, right = (
        side.repartition(n_tasks, "row", "column").groupBy("row", "column")
        for side in (left, right)
    )
    return left.cogroup(right).applyInArrow(process_tile, schema)


def _narrow(state: DataFrame, histograms: DataFrame, k: int) -> DataFrame:
    """Narrow each query's range to the bin of its k-th highest score, or of its lowest if it has fewer than k."""
    bins = histograms.groupBy("slot", "bin").agg(F.sum("n").alias("n"))
    n_higher = F.sum("n").over(Window.partitionBy("slot").orderBy(desc("bin"))) - col(
        "n"
    )
    kth_bins = (
        bins.withColumn("higher", n_higher)
        .filter(col("higher") < k)
        .groupBy("slot")
        .agg(F.min("bin").alias("bin"))
    )
    bin_width = expr(f"(high - low) div {BINS} + 1")
    low = col("low") + col("bin") * bin_width
    return state.join(kth_bins, "slot").select(
        "slot",
        "vec_id",
        "vector",
        low.alias("low"),
        least("high", low + bin_width - 1).alias("high"),
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _iter_score_blocks(
    queries: pa.Table, candidates: pa.Table, skip_own_id: bool
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield query batches with their scores against all candidates. Skipped self-matches score below ``low``."""
    query_matrix = _to_matrix(queries["vector"])
    candidate_matrix = _to_matrix(candidates["vector"])
    dim = min(query_matrix.shape[1], candidate_matrix.shape[1])
    bound = (
        np.linalg.norm(query_matrix, axis=1).max()
        * np.linalg.norm(candidate_matrix, axis=1).max()
    )
    dtype = np.float64 if bound < _EXACT_IN_DOUBLES else np.int64
    query_matrix = query_matrix[:, :dim].astype(dtype)
    candidate_matrix = np.ascontiguousarray(candidate_matrix[:, :dim].T, dtype)
    columns = {
        name: queries[name].to_numpy() for name in ("slot", "vec_id", "low", "high")
    }
    candidate_ids = candidates["vec_id"].to_numpy()
    batch_size = max(1, SCORES_PER_STRIP // max(len(candidates), BINS))
    for start in range(0, len(queries), batch_size):
        batch = {
            name: values[start : start + batch_size] for name, values in columns.items()
        }
        scores = (query_matrix[start : start + batch_size] @ candidate_matrix).astype(
            np.int64
        )
        if skip_own_id:
            np.copyto(
                scores,
                batch["low"][:, None] - 1,
                where=batch["vec_id"][:, None] == candidate_ids,
            )
        yield batch, scores


def _build_score_histograms(
    k: int, skip_own_id: bool, queries: pa.Table, candidates: pa.Table
) -> Iterator[dict]:
    """Yield per-query score histograms for one tile. Bin ``BINS`` is the overflow bin for scores above the range.

    Bins with at least k of the tile's scores above them cannot contain the global k-th score and are omitted.
    """
    for batch, scores in _iter_score_blocks(queries, candidates, skip_own_id):
        low, high = batch["low"], batch["high"]
        eligible_idx = np.flatnonzero(scores >= low[:, None])
        query_idx = eligible_idx // scores.shape[1]
        bins = np.minimum(
            (scores.ravel()[eligible_idx] - low[query_idx])
            // ((high - low) // BINS + 1)[query_idx],
            BINS,
        )
        counts = np.bincount(
            query_idx * (BINS + 1) + bins, minlength=len(low) * (BINS + 1)
        ).reshape(-1, BINS + 1)
        n_higher = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_idx, bins = np.nonzero((counts > 0) & (n_higher < k))
        yield {
            "slot": batch["slot"][query_idx],
            "bin": bins,
            "n": counts[query_idx, bins],
        }


def _select_tile_top_k(
    k: int, skip_own_id: bool, queries: pa.Table, candidates: pa.Table
) -> Iterator[dict]:
    """Yield the tile's scores above the k-th score, plus up to k ties by ascending id, since no others can rank."""
    candidate_ids = candidates["vec_id"].to_numpy()
    for batch, scores in _iter_score_blocks(queries, candidates, skip_own_id):
        kth_score = batch["low"][:, None]
        is_tie = scores == kth_score
        query_idx, candidate_idx = np.nonzero(
            (scores > kth_score) | is_tie & (is_tie.cumsum(axis=1, dtype=np.int32) <= k)
        )
        yield {
            "slot": batch["slot"][query_idx],
            "query_id": batch["vec_id"][query_idx],
            "vec_id": candidate_ids[candidate_idx],
            "score": scores[query_idx, candidate_idx],
        }
