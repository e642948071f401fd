"""Linear algebra on columns of low-dimensional ``array<double>`` vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, lit, xxhash64


def random_vector(dimension: int, *keys: str) -> Column:
    """Hash ``keys`` to a deterministic pseudorandom vector with components uniform between -1 and 1."""
    return array(*(xxhash64(*keys, lit(axis)) / 2.0**63 for axis in range(dimension)))


def sum_vectors(vector: str, dimension: int, weight: Column, divisor: Column) -> Column:
    """Compute ``sum(weight * vector) / divisor`` element-wise, with map-side partial aggregation."""
    return array(
        *(F.sum(weight * col(vector)[axis]) / divisor for axis in range(dimension))
    )


def project_vector(
    vector: str, mean: np.ndarray, matrix: np.ndarray, unit: bool = False
) -> Column:
    """Compute ``(vector - mean) @ matrix``. If ``unit`` is true, L2-normalize the result unless it is all zeros."""

    def project_batch(vectors: pa.Array) -> pa.Array:
        projected = (
            vectors.flatten().to_numpy().reshape(-1, len(matrix)) - mean
        ) @ matrix
        if unit:
            projected /= np.maximum(
                np.linalg.norm(projected, axis=1, keepdims=True), 1e-300
            )
        return pa.ListArray.from_arrays(
            np.arange(len(projected) + 1, dtype=np.int32) * matrix.shape[1],
            projected.ravel(),
        )

    return arrow_udf(project_batch, "array<double>").asNondeterministic()(vector)


def gram_matrix(
    df: DataFrame, vector: Column, dimension: int, weight: Column
) -> np.ndarray:
    """Compute the sum of ``weight * outer(vector, vector)`` over all rows."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimension, dimension))
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(-1, dimension)
            total += vectors.T * batch["weight"].to_numpy() @ vectors
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums = (
        df.select(vector, weight)
        .toDF("vector", "weight")
        .mapInArrow(compute_partial_gram, "cell bigint, value double")
    )
    gram = np.zeros(dimension**2)
    for flat_index, value in partial_sums.groupBy("cell").sum("value").collect():
        gram[flat_index] = value
    return gram.reshape(dimension, dimension)
