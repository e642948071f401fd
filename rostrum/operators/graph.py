"""Iterative graph algorithms. Each pass is materialized to truncate lineage, so a lost executor costs at most one pass.

Archives are long chains of pages. Traversing a chain one link at a time would take one job per page, so these
algorithms use pointer doubling and need about log2(n) passes for a chain of length n.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from rostrum.operators.skew import lookup_join
from rostrum.sources.workspace import (
    run_concurrently,
    discard_materialized,
    materialize,
    materialize_counting,
)

# Number of appended deltas an accumulator table holds before it is compacted.
ADDITIONS_PER_FOLD = 6

ITERATIONS_PER_PASS = 8


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def resolve_chain_ends(pointers: DataFrame) -> DataFrame:
    """Return the final ``target`` of each node's chain and the ``hops`` to it, given one ``(node, target)`` row per node.

    Both are null if the chain enters a cycle. Resolved chains are not rewritten in later passes.
    """
    first_hops = pointers.select(
        "node", "target", lit(1).cast("bigint").alias("hops"), lit(False).alias("ended")
    )
    state, n_pending = materialize_counting(first_hops)
    resolved_dfs = []
    while n_pending:
        next_hops = (
            _union_all([state, *resolved_dfs])
            .select("node", struct("target", "hops", "ended"))
            .toDF("target", "next")
        )
        next_state = lookup_join(
            state.filter("not ended"), next_hops, ["target"]
        ).select(
            "node",
            coalesce("next.target", "target").alias("target"),
            (col("hops") + coalesce("next.hops", lit(0))).alias("hops"),
            coalesce("next.ended", lit(True)).alias("ended"),
        )
        resolved_dfs.append(state.filter("ended"))
        state, n_remaining = materialize_counting(next_state, ~col("ended"))
        # Each pass resolves at least one node of any pending acyclic chain, so no progress means only cycles remain.
        n_pending = n_remaining if n_remaining < n_pending else 0
    chains = _union_all([state, *resolved_dfs])
    return chains.select(
        "node",
        *(when(col("ended"), col(name)).alias(name) for name in ("target", "hops")),
    )


def _traverse_edges(reached: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance ``(source, node, distance)`` rows one hop along ``(node, target, length)`` edges."""
    distance = col("distance") + col("length")
    return reached.join(edges, "node").select(
        "source", col("target").alias("node"), distance.alias("distance")
    )


def _double_pointers(pointers: DataFrame) -> DataFrame:
    """Compose each node's single pointer with its target's pointer, dropping self-loops."""
    next_hops = pointers.select(
        col("node").alias("target"), struct("target", "length").alias("next")
    )
    length = col("length") + col("next.length")
    doubled = pointers.join(next_hops, "target").select(
        "node", "next.target", length.alias("length")
    )
    return doubled.filter(col("node") != col("target"))


def _with_unit_length(edges: DataFrame) -> DataFrame:
    return edges.select("node", "target", lit(1).cast("bigint").alias("length"))


def _init_distances(start_nodes: DataFrame) -> DataFrame:
    return start_nodes.select("source", "node", lit(0).cast("bigint").alias("distance"))


def traverse_chains(start_nodes: DataFrame, pointers: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from each ``source`` with its ``distance``, stopping at a chain end or cycle.

    ``start_nodes`` has ``(source, node)`` rows; ``pointers`` has at most one ``(node, target)`` row per node.
    """
    visited, n_visited = materialize_counting(_init_distances(start_nodes))
    shortcuts = _with_unit_length(pointers)
    while True:
        expanded = (
            visited.unionByName(_traverse_edges(visited, shortcuts))
            .groupBy("source", "node")
            .agg(F.min("distance"))
        )
        expanded = expanded.toDF("source", "node", "distance")
        stale_dfs = (visited, shortcuts)
        (visited, n_expanded), (shortcuts, n_shortcuts) = run_concurrently(
            start_nodes.sparkSession,
            materialize_counting,
            [expanded, _double_pointers(shortcuts)],
        )
        discard_materialized(*stale_dfs)
        if n_expanded == n_visited or not n_shortcuts:
            discard_materialized(shortcuts)
            return visited
        n_visited = n_expanded


def _min_distance_per_node(reached: DataFrame) -> DataFrame:
    nearest = reached.groupBy("node").agg(
        F.min(struct("distance", "source")).alias("best")
    )
    return nearest.select("best.source", "node", "best.distance")


def _filter_improved_distances(reached: DataFrame, known: DataFrame) -> DataFrame:
    """Keep the rows of ``reached`` that improve on their node's best known distance, breaking ties by lowest source."""
    known_distances = known.select(
        col("node").alias("known_node"), struct("distance", "source").alias("known")
    )
    not_improved = (col("node") == col("known_node")) & (
        col("known") <= struct("distance", "source")
    )
    return reached.join(known_distances, not_improved, "left_anti")


class _AccumulatorTable:
    """A materialized table that each pass appends to and joins on ``node``, with a bounded query plan size.

    The base table is cached and partitioned by ``node``, so joins do not shuffle it. Lost partitions are reloaded.
    """

    def __init__(self, rows: DataFrame):
        self._stored, self._additions = rows, []
        self._bulk = self._by_node(rows)

    @staticmethod
    def _by_node(rows: DataFrame) -> DataFrame:
        return (
            rows.repartition("node")
            .sortWithinPartitions("node")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )

    def parts(self) -> list[DataFrame]:
        """Return the base table and the union of any deltas appended since the last compaction."""
        return (
            [self._bulk, _union_all(self._additions)]
            if self._additions
            else [self._bulk]
        )

    def add(self, delta: DataFrame) -> None:
        """Append a materialized table and take ownership of it. It stays readable at least until the next call."""
        if len(self._additions) == ADDITIONS_PER_FOLD:
            compacted = materialize(_union_all(self.parts()))
            self.release()
            self._stored, self._additions, self._bulk = (
                compacted,
                [],
                self._by_node(compacted),
            )
        self._additions.append(delta)

    def release(self) -> None:
        """Unpersist the cache and discard the materialized tables."""
        self._bulk.unpersist()
        discard_materialized(self._stored, *self._additions)


def find_nearest_sources(
    start_nodes: DataFrame, edges: DataFrame, chain_edges: DataFrame
) -> DataFrame:
    """Return the nearest ``source`` and its ``distance`` for each reachable ``node``, breaking ties by lowest source.

    ``start_nodes`` has ``(source, node)`` rows and ``edges`` has ``(node, target)`` rows. ``chain_edges`` holds at most
    one of the edges per node, chosen as likely to lie on a long path. Shortcuts along those edges affect only the
    number of passes, not the result. Each pass expands the nodes that improved in the previous one.
    """
    spark = start_nodes.sparkSession
    frontier, shortcuts = run_concurrently(
        spark,
        materialize,
        [
            _min_distance_per_node(_init_distances(start_nodes)),
            _with_unit_length(chain_edges),
        ],
    )
    distance_table = _AccumulatorTable(frontier)
    edge_table = _AccumulatorTable(_with_unit_length(edges))
    initial_shortcuts = shortcuts
    shortcut_length = 1
    should_double = True
    while True:
        reached = _min_distance_per_node(
            _union_all([_traverse_edges(frontier, part) for part in edge_table.parts()])
        )
        pending_dfs = [
            reduce(_filter_improved_distances, distance_table.parts(), reached)
        ] + ([_double_pointers(shortcuts)] if should_double else [])
        (frontier, n_improved), *doubling_results = run_concurrently(
            spark, materialize_counting, pending_dfs
        )
        distance_table.add(frontier)
        if should_double:
            (shortcuts, n_shortcuts), shortcut_length = (
                doubling_results[0],
                2 * shortcut_length,
            )
            # A path fits a shortcut of twice the length only if its shortcut count exceeds the current length.
            should_double = n_shortcuts > shortcut_length
            edge_table.add(shortcuts)
        if not n_improved:
            break
    nearest = materialize(_min_distance_per_node(_union_all(distance_table.parts())))
    distance_table.release()
    edge_table.release()
    discard_materialized(initial_shortcuts)
    return nearest


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each non-null ``node`` from ``(node, target, weight)`` edges.

    Expects one edge per pair and ignores edges with an endpoint outside ``nodes``. Dangling nodes distribute their
    score uniformly. Iteration stops when no score's relative change over a pass exceeds ``tolerance``.
    """
    nodes, n_nodes = materialize_counting(nodes.select("node").dropna())
    valid_edges = materialize(
        edges.join(nodes, "node", "left_semi").join(
            nodes.toDF("target"), "target", "left_semi"
        )
    )
    transitions = materialize(
        _build_transitions(nodes, max(n_nodes, 1), valid_edges, damping)
    )
    state = nodes.withColumn("score", lit(1.0))
    n_unconverged = n_nodes
    while n_unconverged:
        scores = state.select("node", "score")
        for _ in range(ITERATIONS_PER_PASS):
            contributions = lookup_join(transitions, scores, ["node"], "inner").groupBy(
                col("target").alias("node")
            )
            scores = contributions.agg(
                F.sum(col("score") * col("share")).alias("score")
            )
        scores_with_previous = lookup_join(
            scores, state.select("node", col("score").alias("before")), ["node"]
        )
        is_unconverged = F.abs(col("score") - col("before")) > tolerance * col("score")
        previous_state, (state, n_unconverged) = state, materialize_counting(
            scores_with_previous, is_unconverged
        )
        discard_materialized(previous_state)
    discard_materialized(valid_edges, transitions)
    final_scores = state.dropna(subset="node")
    return final_scores.select(
        "node",
        (col("score") / final_scores.agg(F.sum("score")).scalar()).alias("score"),
    )


def _build_transitions(
    nodes: DataFrame, n_nodes: int, edges: DataFrame, damping: float
) -> DataFrame:
    """Return the transition probability (``share``) from each ``node`` to each ``target``.

    Teleportation and dangling nodes are routed through a hub (the null node), so an iteration is one join and one sum.
    The hub has a self-loop, without which scores would oscillate forever on a graph of only dangling nodes.
    """
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("total"))
    hub = lit(None).cast(nodes.schema["node"].dataType)
    self_loop_prob = 1 / 3
    edge_transitions = lookup_join(edges, out_weights, ["node"]).select(
        "node", "target", damping * col("weight") / col("total")
    )
    teleport_prob = when(col("total").isNull(), 1.0).otherwise(1 - damping)
    to_hub = nodes.join(out_weights, "node", "left").select("node", hub, teleport_prob)
    from_hub = nodes.select(hub, "node", lit((1 - self_loop_prob) / n_nodes))
    hub_self_loop = nodes.sparkSession.range(1).select(hub, hub, lit(self_loop_prob))
    return reduce(
        DataFrame.union, [edge_transitions, to_hub, from_hub, hub_self_loop]
    ).toDF("node", "target", "share")
