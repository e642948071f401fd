"""Bloom filters that avoid shuffling wide rows that have no match in a join.

A filter is a small table. Each of its rows is a block of eight 64-bit words, and a key sets one bit in each word of
one block. It is built by an aggregation and applied by a broadcast join, so it never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from rostrum.sources.workspace import (
    discard_materialized,
    materialize,
    materialize_counting,
)

WORDS_PER_BLOCK = 8

# 16 bits per key gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32

# Caps the broadcast bitset at 64 MiB. Exceeding capacity adds false positives but never causes false negatives.
MAX_BLOCKS = 2**20

BLOCKS_PER_TASK = 2**14


class BloomFilter:
    """A split-block Bloom filter over the single column of ``keys``, with few false positives and no false negatives.

    ``n_keys`` sizes the filter and may be an estimate. The probed column must have the same data type as the keys.
    """

    def __init__(self, keys: DataFrame, n_keys: int):
        self._n_blocks = min(n_keys // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        word_aggs = (
            expr(f"bit_or({mask}) AS {word}")
            for word, mask in _bit_mask_exprs("key").items()
        )
        blocks = (
            keys.toDF("key")
            .groupBy(expr(f"{self._block('key')} AS _bloom_block"))
            .agg(*word_aggs)
        )
        self._blocks = materialize(
            blocks.coalesce(self._n_blocks // BLOCKS_PER_TASK + 1)
        )

    def _block(self, key: str) -> str:
        return f"pmod(xxhash64(`{key}`), {self._n_blocks})"

    def _join(self, rows: DataFrame, key: str, how: str) -> DataFrame:
        all_bits_set = " AND ".join(
            f"({word} & {mask}) != 0" for word, mask in _bit_mask_exprs(key).items()
        )
        return rows.join(
            broadcast(self._blocks),
            expr(f"{self._block(key)} = _bloom_block AND {all_bits_set}"),
            how,
        )

    def passing(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` column value may be in the filter."""
        return self._join(rows, key, "left_semi")

    def failing(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` column value is definitely not in the filter."""
        return self._join(rows, key, "left_anti")


def _bit_mask_exprs(key: str) -> dict[str, str]:
    """Map each word of a block to the SQL expression for the ``key`` column's single-bit mask."""
    return {
        f"_bloom_word_{index}": f"shiftleft(1L, int(shiftright(xxhash64(`{key}`, 'bits'), {6 * index}) & 63))"
        for index in range(WORDS_PER_BLOCK)
    }


def build_bloom_filter(keys: DataFrame) -> BloomFilter:
    """Build a Bloom filter when the key count is unknown, materializing and counting the keys in one pass."""
    materialized_keys, n_keys = materialize_counting(keys)
    bloom_filter = BloomFilter(materialized_keys, n_keys)
    discard_materialized(materialized_keys)
    return bloom_filter


def bloom_left_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, n_keys: int
) -> DataFrame:
    """Left-join a materialized ``lookup_df`` of about ``n_keys`` keys. Nearly all unmatched rows skip the shuffle."""
    bloom_filter = BloomFilter(lookup_df.select(key), n_keys)
    joined = bloom_filter.passing(rows, key).join(lookup_df, key, "left")
    return joined.unionByName(bloom_filter.failing(rows, key), allowMissingColumns=True)


def bloom_anti_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, n_keys: int
) -> DataFrame:
    """Anti-join a materialized ``lookup_df`` of about ``n_keys`` keys. Nearly all unmatched rows skip the shuffle.

    The rest are sorted by key, so materialized rows with unique keys keep the same order across task retries.
    """
    bloom_filter = BloomFilter(lookup_df.select(key), n_keys)
    false_positives = (
        bloom_filter.passing(rows, key)
        .join(lookup_df, key, "left_anti")
        .sortWithinPartitions(key)
    )
    return bloom_filter.failing(rows, key).unionByName(false_positives)
