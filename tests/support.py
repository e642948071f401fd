"""Small helpers for building input rows and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb

from rostrum.sources.tables import SCHEMAS


def timestamp_at(seconds=0.0):
    """Return the timestamp ``seconds`` after midnight UTC on 2025-03-10."""
    return datetime(2025, 3, 10, tzinfo=UTC) + timedelta(seconds=seconds)


def table(spark, name, *rows):
    """Build a DataFrame from dicts using the named table's schema. Omitted columns are null."""
    return spark.createDataFrame(list(rows), SCHEMAS[name])


def _to_comparable(value, scale):
    if isinstance(value, float):
        return float(f"{value * scale:.11g}")
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, (list, tuple)):
        return tuple(_to_comparable(item, scale) for item in value)
    return value


def assert_rows(df, expected):
    """Assert that ``df`` contains exactly the expected tuples, including duplicates, in any order.

    Floats are compared to 11 significant digits.
    """
    row_lists = df.collect(), list(expected)
    # Sums that differ in the last bit can round differently. Scale them slightly to avoid the rounding boundary.
    for scale in (1 + 1e-13, 1 - 1e-13, 1):
        actual_counts, expected_counts = (
            Counter(_to_comparable(row, scale) for row in rows) for rows in row_lists
        )
        if actual_counts == expected_counts:
            return
    raise AssertionError(
        f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sum_plan_metric(df, operator, metric):
    """Execute ``df`` and sum ``metric`` over the plan nodes whose class name ends in ``operator``."""

    def sum_subtree(node):
        class_name = node.getClass().getSimpleName()
        if class_name == "AdaptiveSparkPlanExec":
            return sum_subtree(node.executedPlan())
        if class_name.endswith("QueryStageExec"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if class_name.endswith(operator) else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def count_shuffled_bytes(df):
    """Execute ``df`` and return the total uncompressed shuffle size in bytes."""
    return _sum_plan_metric(df, "ShuffleExchangeExec", "dataSize")


def count_joined_rows(df):
    """Execute ``df`` and return the total number of output rows across all joins."""
    return _sum_plan_metric(df, "JoinExec", "numOutputRows")


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config values, restoring them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
