"""Exact duplicate detection, so that deduplication processes only one document per group of identical texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, min_by, sha2, unhex

from rostrum.operators.skew import lookup_join


def text_digest(text: Column | str) -> Column:
    """Return the binary SHA-256 digest of a text, for exact matching."""
    return unhex(sha2(text, 256))


def find_exact_duplicates(df: DataFrame, order_by: Column) -> DataFrame:
    """Given ``(node, digest)`` rows, map each duplicate ``node`` to ``other``, the first node with that digest."""
    groups = df.groupBy("digest").agg(
        min_by("node", order_by).alias("other"), count("*").alias("n")
    )
    duplicates = lookup_join(
        df.select("node", "digest"), groups.filter("n > 1"), ["digest"], "inner"
    )
    return duplicates.filter("node != other").select("node", "other")
