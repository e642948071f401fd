"""Connected components of a graph with integer node ids, used to cluster near-duplicates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from rostrum.llm.tasks import map_shards, num_partitions_for, hash_to_shard
from rostrum.operators.skew import lookup_join
from rostrum.sources.workspace import discard_materialized, materialize_counting

EDGES_PER_SHARD = 500_000


def connected_components(edges: DataFrame, n_edges: int) -> tuple[DataFrame, int]:
    """Return materialized ``(node, root)`` rows for all non-root nodes, along with the row count.

    ``edges`` has approximately ``n_edges`` rows of ``(node, other)``. A root is the smallest node in its component.
    In each iteration, every shard replaces its edges with one star graph per local component. The rows of a node with
    multiple roots are co-located in the next iteration, and pointer jumping halves long chains. The first iteration
    shards on both endpoints and emits at most one row per node per shard, so high-degree nodes do not cause skew.
    """
    edges = edges.select(
        "node",
        "other",
        hash_to_shard(
            num_partitions_for(n_edges, EDGES_PER_SHARD), "node", "other"
        ).alias("shard"),
    )
    previous_stars = []
    while True:
        stars, n_edges = materialize_counting(
            map_shards(edges, _local_components, "node bigint, root bigint")
        )
        discard_materialized(*previous_stars)
        if _has_converged(stars):
            return stars, n_edges
        next_roots = stars.groupBy("node").agg(F.min("root")).toDF("root", "onward")
        edges = lookup_join(stars, next_roots, ["root"]).select(
            "node",
            coalesce("onward", "root").alias("other"),
            hash_to_shard(num_partitions_for(n_edges, EDGES_PER_SHARD), "node").alias(
                "shard"
            ),
        )
        previous_stars = [stars]


def _has_converged(stars: DataFrame) -> bool:
    """Return True if every node has at most one root and no root points to another root."""
    endpoints = stars.select(
        posexplode(array("root", "node")).alias("is_member", "node")
    )
    node_counts = endpoints.groupBy("node").agg(
        F.sum("is_member").alias("n_roots"), count("*").alias("n_rows")
    )
    return node_counts.filter("n_roots > 0 and n_rows > 1").count() == 0


def _local_components(edges: pa.Table) -> pa.Table:
    """Map each non-root node to the smallest node reachable through the given edges."""
    nodes, endpoints = np.unique(
        np.stack([edges["node"].to_numpy(), edges["other"].to_numpy()]),
        return_inverse=True,
    )
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root = parents != np.arange(len(nodes))
    return pa.table({"node": nodes[non_root], "root": nodes[parents[non_root]]})
