"""Test strict unions, exploding arrays and selecting rows by position."""

import pytest
from pyspark.errors import SparkRuntimeException

from rostrum import SchemaMismatch
from rostrum.operators.reshape import (
    explode_aligned,
    explode_cycled,
    head,
    slice_rows,
    tail,
    union_strict,
)
from tests.support import assert_rows

LIST_COLUMNS = {"xs": "x", "ys": "y"}


def make_lists_df(spark, *rows):
    indexed_rows = [(i, *row) for i, row in enumerate(rows)]
    return spark.createDataFrame(
        indexed_rows, "id int, xs array<string>, ys array<string>"
    )


def test_union_strict_keeps_duplicates_and_rejects_type_widening(spark):
    assert_rows(union_strict([spark.range(2), spark.range(1)]), [(0,), (0,), (1,)])
    with pytest.raises(SchemaMismatch, match="table 2"):
        union_strict([spark.range(2), spark.range(1).selectExpr("int(id) AS id")])
    with pytest.raises(ValueError, match="no tables"):
        union_strict([])


def test_explode_cycled_repeats_shorter_arrays_only_if_lengths_divide_evenly(spark):
    df = make_lists_df(
        spark,
        (list("abcd"), ["1", None]),
        (list("abc"), list("12")),
        (["a"], []),
        (None, ["1"]),
        ([], []),
    )
    expected = [
        (0, 1, "a", "1"),
        (0, 2, "b", None),
        (0, 3, "c", "1"),
        (0, 4, "d", None),
    ]
    assert_rows(explode_cycled(df, LIST_COLUMNS), expected)


def test_explode_aligned_zips_arrays_and_rejects_length_mismatch(spark):
    df = make_lists_df(spark, (list("ab"), list("12")), ([], []))
    assert_rows(
        explode_aligned(df, LIST_COLUMNS),
        [(0, 1, "a", "1"), (0, 2, "b", "2"), (1, 0, None, None)],
    )
    with pytest.raises(SparkRuntimeException, match="differ in length"):
        explode_aligned(
            make_lists_df(spark, (list("ab"), ["1"])), LIST_COLUMNS
        ).collect()


def test_head_and_tail(spark):
    df = spark.range(10).repartition(3)
    assert [row.id for row in head(df, ["id"], 2).collect()] == [0, 1]
    assert [row.id for row in tail(df, ["id"], 2).collect()] == [8, 9]


@pytest.mark.parametrize("first, last", [(2, 4), (1_499, 1_502)])
def test_slice_rows_bounds_are_one_based_and_inclusive(spark, first, last):
    df = spark.range(0, 300_000, 100).selectExpr("id", "id % 200 AS key")
    expected_global = [
        (100 * (position - 1), position) for position in range(first, last + 1)
    ]
    assert_rows(slice_rows(df, "id", first, last).drop("key"), expected_global)
    positions = range(first, min(last, 1_500) + 1)
    expected_per_key = [
        (key + 200 * (position - 1), key, position)
        for key in (0, 100)
        for position in positions
    ]
    assert_rows(slice_rows(df, "id", first, last, keys=["key"]), expected_per_key)


def test_slice_rows_rejects_reversed_bounds(spark):
    with pytest.raises(ValueError, match="first <= last"):
        slice_rows(spark.range(3), "id", 3, 2)
