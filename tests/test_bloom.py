"""Test that Bloom-filtered joins match regular joins regardless of filter saturation."""

import pytest

from rostrum.operators import bloom
from tests.support import assert_rows


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 50_000, 10)
    probe_df = spark.range(50_000)
    bloom_filter = bloom.BloomFilter(keys_df, 5_000)
    matched_ids = {row.id for row in bloom_filter.passing(probe_df, "id").collect()}
    assert matched_ids >= set(range(0, 50_000, 10)) and len(matched_ids) < 5_150
    assert bloom_filter.failing(probe_df, "id").count() == 50_000 - len(matched_ids)


@pytest.mark.parametrize(
    "n_keys, max_blocks", [(0, 1), (200, 1), (200, bloom.MAX_BLOCKS)]
)
def test_bloom_joins_match_regular_joins(spark, monkeypatch, n_keys, max_blocks):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    left_df = spark.range(1_000).selectExpr("nullif(id div 2, 7) AS key", "id")
    right_df = spark.range(n_keys).selectExpr("nullif(id * 2, 4) AS key", "id AS value")
    assert_rows(
        bloom.bloom_left_join(left_df, right_df, "key", n_keys),
        left_df.join(right_df, "key", "left").collect(),
    )
    assert_rows(
        bloom.bloom_anti_join(left_df, right_df, "key", n_keys),
        left_df.join(right_df, "key", "left_anti").collect(),
    )


def test_anti_join_returns_false_positive_rows_sorted_by_key(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 1)
    descending_df = spark.range(100, 0, -1, 1)
    saturating_keys_df = spark.range(1_000, 6_000)
    unmatched_df = bloom.bloom_anti_join(descending_df, saturating_keys_df, "id", 5_000)
    assert [row.id for row in unmatched_df.collect()] == list(range(1, 101))
