"""Length checks for the parallel arrays extracted from a scraped page."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    explode,
    greatest,
    lit,
    try_mod,
    when,
)


def length(items: Column | str) -> Column:
    """Return the array size, including null elements, or 0 for a null array."""
    return coalesce(array_size(items), lit(0))


def drop_nulls(items: Column | str) -> Column:
    """Remove null elements. A null array becomes an empty array."""
    return coalesce(array_compact(items), array())


def all_non_empty(array_cols: Iterable[str]) -> Column:
    """Check whether every array has at least one element."""
    return reduce(and_, (length(items) > 0 for items in array_cols))


def all_same_length(array_cols: Iterable[str]) -> Column:
    """Check whether all arrays have the same length."""
    first, *others = map(length, array_cols)
    return reduce(and_, (other == first for other in others), lit(True))


def record_count(array_cols: Iterable[str]) -> Column:
    """Return the number of records produced by repeating the shorter arrays to match the longest.

    Return 0 if any array is empty or its length does not evenly divide the maximum length.
    """
    lengths = [length(items) for items in array_cols]
    max_length = greatest(*lengths, lit(0))
    return when(
        reduce(and_, (try_mod(max_length, size) == 0 for size in lengths)), max_length
    ).otherwise(0)


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator to block predicate pushdown, so downstream filters do not recompute it."""
    return explode(array(value))
