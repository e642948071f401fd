"""Union DataFrames, explode parallel arrays, and select rows by position."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    desc,
    explode,
    get,
    lit,
    posexplode_outer,
    raise_error,
    sequence,
    when,
)

from rostrum.functions.lists import all_same_length, record_count
from rostrum.operators.skew import with_row_numbers, top_per_key
from rostrum.schema import require_exact_columns


def union_strict(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames, keeping duplicates. Unlike ``union``, raise if column names, order or types differ."""
    if not dfs:
        raise ValueError("There are no tables to stack")
    for index, df in enumerate(dfs, start=1):
        require_exact_columns(df, dict(dfs[0].dtypes), f"table {index}")
    return reduce(DataFrame.unionByName, dfs)


def explode_cycled(
    df: DataFrame, array_cols: Mapping[str, str], position: str = "record_no"
) -> DataFrame:
    """Explode parallel arrays into records, cycling shorter arrays (e.g. repeating one title for every paragraph).

    ``array_cols`` maps each array column to its output column. Rows with incompatible array lengths are dropped.
    """
    other_cols = [name for name in df.columns if name not in array_cols]
    n_records = record_count(array_cols)
    numbered = df.withColumn(
        position, explode(when(n_records > 0, sequence(lit(1), n_records)))
    )
    index = col(position) - 1
    elements = (
        get(array_col, index % array_size(array_col)).alias(name)
        for array_col, name in array_cols.items()
    )
    return numbered.select(*other_cols, position, *elements)


def explode_aligned(
    df: DataFrame, array_cols: Mapping[str, str], position: str = "item_no"
) -> DataFrame:
    """Zip and explode parallel arrays with 1-based positions. Empty arrays produce one row of nulls at position 0.

    ``array_cols`` maps each array column to its output column. Arrays of unequal length fail the job rather than
    being padded; filter on ``all_same_length`` first to exclude such rows.
    """
    other_cols = [name for name in df.columns if name not in array_cols]
    length_error = raise_error(
        lit(f"The lists {', '.join(array_cols)} differ in length")
    )
    zipped = when(all_same_length(array_cols), arrays_zip(*array_cols)).otherwise(
        length_error
    )
    exploded = df.select(*other_cols, posexplode_outer(zipped).alias("_index", "_item"))
    elements = (
        col("_item")[array_col].alias(name) for array_col, name in array_cols.items()
    )
    return exploded.select(
        *other_cols, coalesce(col("_index") + 1, lit(0)).alias(position), *elements
    )


def head(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows. DataFrames are unordered, so ``order_by`` must be a unique sort key."""
    return df.orderBy(*order_by).limit(n)


def tail(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the last ``n`` rows, in ascending order."""
    return df.orderBy(*map(desc, order_by)).limit(n).orderBy(*order_by)


def slice_rows(
    df: DataFrame,
    unique_id: str,
    first: int,
    last: int,
    keys: Sequence[str] = (),
    position: str = "position",
) -> DataFrame:
    """Return rows ``first`` to ``last`` (1-based, inclusive) for each key, ordered by ``unique_id``."""
    if not 1 <= first <= last:
        raise ValueError(
            f"Positions must satisfy 1 <= first <= last, not {first} and {last}"
        )
    if last <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = top_per_key(df, keys, [unique_id], last, position)
    else:
        numbered = with_row_numbers(df, keys, unique_id, position)
    return numbered.filter(col(position).between(first, last)).withColumn(
        position, col(position).cast("int")
    )
