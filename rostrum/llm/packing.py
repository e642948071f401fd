"""Pack documents into as few training sequences as possible, using the minimum bin slack heuristic.

Each sequence is seeded with one chunk. A bitset subset-sum search then finds the combination of available lengths
that best fills the remaining space, and those chunks are removed from the pool. Chunks of equal length are
interchangeable, so the heuristic runs on the length histogram, which has at most ``capacity`` entries regardless of
corpus size, and each packing pattern is repeated while enough chunks remain. The whole corpus is therefore a single
bin-packing problem, which avoids underfilled sequences at the end of each partition.

Spark computes the histogram, ranks the chunks within each length and joins each chunk to its slot by rank.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from rostrum.llm.tasks import hash_to_shard
from rostrum.llm.tokens import ID_BYTES, count_ids
from rostrum.sources.workspace import materialize

DEFAULT_CAPACITY = 2048

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "stop_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def split_into_chunks(
    encoded: DataFrame, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Split each document's ``ids`` into chunks of ``capacity`` tokens; the last chunk may be shorter.

    Returns ``doc_id``, ``piece`` (the 0-based chunk index), ``start``, ``length`` and the chunk's ``ids``. A document
    that fits is not split, and one with null or empty ids produces no rows.
    """
    last_start = count_ids("ids") - 1
    starts = when(last_start >= 0, sequence(lit(0), last_start, lit(capacity)))
    chunks = encoded.select("doc_id", posexplode(starts).alias("piece", "start"), "ids")
    chunks = chunks.withColumn(
        "ids", substring("ids", ID_BYTES * col("start") + 1, ID_BYTES * capacity)
    )
    return chunks.select(
        "doc_id", "piece", "start", count_ids("ids").alias("length"), "ids"
    )


def pack_chunks(chunks: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Assign each chunk a 0-based ``sequence_id`` and an ``offset``, so that chunks in a sequence are contiguous.

    ``chunks`` must have ``doc_id``, ``piece`` and ``length``. Other columns pass through; an existing ``sequence_id``
    or ``offset`` is overwritten. The result is independent of input partitioning, except that chunks that tie on all
    three columns may swap positions. Such duplicates, and chunks with a null id, each get their own slot.
    A chunk whose length is null or below 1 is left unassigned, with nulls in both columns; one longer than
    ``capacity`` raises ``ValueError``. Empty input returns an empty result.
    """
    spark = chunks.sparkSession
    length = coalesce(greatest(col("length").cast("bigint"), lit(0)), lit(0))
    unassigned = chunks.drop("sequence_id", "offset")
    materialized = materialize(
        unassigned.select(struct("*").alias("row"), length.alias("length"))
    )
    counts = dict(
        materialized.groupBy(least("length", lit(capacity + 1))).count().collect()
    )
    if capacity + 1 in counts:
        raise ValueError(
            f"{counts[capacity + 1]} pieces are longer than {capacity}; cut them first"
        )

    slots = list(
        _assign_slots(
            {length: count for length, count in counts.items() if length}, capacity
        )
    )
    slot_schema = pa.schema((name, pa.int64()) for name in _SLOT_COLUMNS)
    # Safe to broadcast: the plan has a few patterns per distinct length, so it scales with capacity, not corpus size.
    plan = broadcast(spark.createDataFrame(pa.Table.from_pylist(slots, slot_schema)))
    ranked = _rank_within_length(materialized, isqrt(max(counts.values(), default=1)))
    in_slot = (ranked["length"] == plan["length"]) & col("rank").between(
        col("first_rank"), col("stop_rank") - 1
    )
    return ranked.join(plan, in_slot, "left").select(
        "row.*",
        expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        (
            col("first_offset")
            + expr("(rank - first_rank) % per_sequence") * plan["length"]
        ).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed chunks, returning ``sequence_id``, ``doc_ids``, ``offsets`` and ``ids``.

    The number of chunks in a sequence cannot exceed its capacity, so group size is bounded.
    """
    assigned = packed.filter(col("sequence_id").isNotNull())
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        assigned.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def _rank_within_length(chunks: DataFrame, n_blocks: int) -> DataFrame:
    """Rank chunks from 0 within each length, salting into blocks so that a skewed length is ranked by many tasks."""
    salted = chunks.withColumn(
        "block", hash_to_shard(n_blocks, "row.doc_id", "row.piece")
    )
    preceding_blocks = (
        Window.partitionBy("length")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_preceding = coalesce(F.sum("count").over(preceding_blocks), lit(0))
    block_offsets = (
        salted.groupBy("length", "block")
        .count()
        .select("length", "block", n_preceding.alias("before"))
    )
    rank_in_block = row_number().over(
        Window.partitionBy("length", "block").orderBy("row.doc_id", "row.piece")
    )
    ranked = salted.withColumn("place", rank_in_block).join(
        block_offsets, ["length", "block"]
    )
    return ranked.select(
        "row", "length", (col("before") + col("place") - 1).alias("rank")
    )


def solve_subset_sum(available: Mapping[int, int], target: int) -> Counter[int]:
    """Return the multiset of lengths whose sum is closest to ``target`` without exceeding it.

    ``available`` maps each length to its chunk count, longest first. Bit s of ``reachable`` is set if some subset sums
    to s. The search stops at the first exact fit, which saves short chunks for gaps that only they can fill.
    """
    reachable, target_mask = 1, (2 << target) - 1
    steps = []
    for length, count in available.items():
        remaining = min(count, target // length)
        group_size = 1
        # Binary splitting: groups of 1, 2, 4, ... chunks can be combined to form any count.
        while remaining and not reachable >> target:
            group_size = min(group_size, remaining)
            steps.append((length, group_size, reachable))
            reachable |= reachable << length * group_size & target_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> target:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def plan_packing_patterns(
    counts: Mapping[int, int], capacity: int
) -> list[tuple[Counter[int], int]]:
    """Return each packing pattern (the chunk lengths in one sequence) with the number of sequences that use it.

    Seeding each sequence with the longest chunk is usually best. When one length dominates, it is better to seed with
    that length while others are still available to fill the rest. Both strategies are run, and the plan with fewer
    sequences is returned.
    """

    def get_dominant_length(available: Mapping[int, int]) -> int:
        return max(available, key=lambda length: length * available[length])

    plans = (
        list(_fill_sequences(counts, capacity, select_seed))
        for select_seed in (max, get_dominant_length)
    )
    return min(plans, key=lambda plan: sum(repeats for _, repeats in plan))


def _fill_sequences(
    counts: Mapping[int, int],
    capacity: int,
    select_seed: Callable[[Mapping[int, int]], int],
) -> Iterator[tuple[Counter[int], int]]:
    available = dict(sorted(counts.items(), reverse=True))
    while available:
        seed_length = select_seed(available)
        available[seed_length] -= 1
        pattern = solve_subset_sum(available, capacity - seed_length)
        available[seed_length] += 1
        pattern[seed_length] += 1
        repeats = min(
            available[length] // per_sequence
            for length, per_sequence in pattern.items()
        )
        for length, per_sequence in pattern.items():
            available[length] -= per_sequence * repeats
            if not available[length]:
                del available[length]
        yield pattern, repeats


def _assign_slots(counts: Mapping[int, int], capacity: int) -> Iterator[dict[str, int]]:
    """Yield the range of chunk ranks, and their starting sequence and offset, for each length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern, repeats in plan_packing_patterns(counts, capacity):
        offset = 0
        for length, per_sequence in sorted(pattern.items(), reverse=True):
            stop_rank = next_rank[length] + per_sequence * repeats
            yield dict(
                zip(
                    _SLOT_COLUMNS,
                    (
                        length,
                        next_rank[length],
                        stop_rank,
                        per_sequence,
                        first_sequence,
                        offset,
                    ),
                )
            )
            next_rank[length] = stop_rank
            offset += per_sequence * length
        first_sequence += repeats
