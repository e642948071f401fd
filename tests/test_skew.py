"""Test that skew-resistant operators match plain joins and windows and split hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last, lit, row_number, spark_partition_id

from rostrum.operators import pages, skew, statements
from tests.support import assert_rows, get_final_plan, settings, count_shuffled_bytes

TINY_PARTITION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


@pytest.fixture
def rows(spark):
    """Return negative and positive IDs spanning many blocks, with a hot null key and mostly null values."""
    return spark.range(-300_000, 900_000, 397).selectExpr(
        "id",
        "if(id % 3 = 0, null, id % 11) AS key",
        "if(id % 173 = 0, id, null) AS value",
    )


@pytest.mark.parametrize("id_spacing", [1, 2**25, 2**43])
def test_row_numbers_across_blocks_match_single_window(rows, id_spacing):
    rows = rows.withColumn("id", col("id") * id_spacing)
    expected_df = rows.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert_rows(skew.with_row_numbers(rows, ["key"], "id", "n"), expected_df.collect())


def test_paragraph_numbers_across_blocks_match_single_window(rows):
    rows = rows.selectExpr(
        "id AS row_id", "string(pmod(id, 2)) AS file_name", "string(key) AS url"
    )
    expected_df = rows.withColumn(
        "n", row_number().over(Window.partitionBy("file_name", "url").orderBy("row_id"))
    )
    assert_rows(statements.with_paragraph_numbers(rows), expected_df.collect())


def test_previous_value_is_forward_filled_across_all_null_blocks(spark, rows):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = rows.withColumn(
        "last", last("value", ignorenulls=True).over(preceding_window)
    ).collect()
    assert_rows(
        skew.with_previous_value(
            rows, ["key"], ["id"], skew.id_block("id"), "value", "last"
        ),
        expected,
    )

    with settings(spark, TINY_PARTITION_SETTINGS):
        blocks_df = skew.with_range_blocks(rows, ["key"], ["id"], "block")
    assert blocks_df.filter("key IS NULL").select("block").distinct().count() > 1
    assert_rows(
        skew.with_previous_value(
            blocks_df, ["key"], ["id"], col("block"), "value", "last"
        ).drop("block"),
        expected,
    )


def test_row_numbering_splits_single_key_across_tasks(spark):
    with settings(spark, TINY_PARTITION_SETTINGS):
        numbered_df = skew.with_row_numbers(
            spark.range(0, 4_000_000, 50).withColumn("key", lit(1)), ["key"], "id", "n"
        )
        by_partition = numbered_df.groupBy(spark_partition_id())
        partition_stats = by_partition.agg(
            count("*").alias("rows"), F.max("n").alias("top")
        ).collect()
    assert max(stats.top for stats in partition_stats) == 80_000
    assert max(stats.rows for stats in partition_stats) < 80_000 / 3


def test_lookup_join_on_aggregate_splits_hot_key_unlike_plain_join(spark):
    facts_df = spark.range(50_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 < 8, 0, id) AS key"
    )
    totals_df = facts_df.groupBy("key").count()
    with settings(spark, TINY_PARTITION_SETTINGS):
        assert "skew=true" not in get_final_plan(
            facts_df.join(totals_df, "key", "left")
        )
        assert "skew=true" in get_final_plan(
            skew.lookup_join(facts_df, totals_df, ["key"])
        )


def test_lookup_join_is_null_safe(spark):
    df = spark.createDataFrame(
        [("a", None), (None, "a"), ("b", "b")], "x string, y string"
    )
    joined_df = skew.lookup_join(
        df,
        spark.createDataFrame([("a", None, 1)], "x string, y string, n int"),
        ["x", "y"],
    )
    assert_rows(joined_df, [("a", None, 1), (None, "a", None), ("b", "b", None)])


def test_top_per_key_applies_partial_limit_before_shuffle(rows):
    plan = get_final_plan(skew.top_per_key(rows, ["key"], ["id"], 3, "place"))
    assert plan.index("Exchange") < plan.index("row_number(), 3, Partial")


def test_hot_key_predicate_matches_all_frequent_keys_with_few_false_positives(spark):
    df = spark.range(50_000).selectExpr(
        "CASE id % 20 WHEN 0 THEN null WHEN 1 THEN 0 ELSE id END AS key"
    )
    is_hot_key = skew.build_hot_key_predicate(df, ["key"])
    matched_keys = {row.key for row in df.filter(is_hot_key).distinct().collect()}
    assert {None, 0} <= matched_keys and len(matched_keys) <= 4 * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert df.filter(is_hot_key.isNull()).isEmpty()
    assert df.filter(skew.build_hot_key_predicate(df.limit(0), ["key"])).isEmpty()


def make_queue_events(spark, n_events, url_expr, micros_expr):
    """Generate events where even IDs are queue entries and odd IDs are fetches."""
    id_exprs = (
        "if(id % 2 = 0, id, null) AS queue_id",
        "if(id % 2 = 1, id, null) AS fetch_id",
    )
    return spark.range(n_events, numPartitions=8).selectExpr(
        f"{url_expr} AS url", f"{micros_expr} AS micros", *id_exprs
    )


def test_first_fetch_join_matches_naive_join_for_hot_rare_and_null_urls(spark):
    micros_per_minute = 60_000_000
    url_expr = (
        "CASE id % 5 WHEN 0 THEN 'hot' WHEN 1 THEN null ELSE string(id div 20) END"
    )
    events_df = make_queue_events(
        spark,
        4_000,
        url_expr,
        f"pmod(hash(id), if(id % 5 < 2, 400, 8)) * {micros_per_minute}L",
    )
    events_df = events_df.union(
        events_df.filter("queue_id % 7 = 0 OR fetch_id % 7 = 0")
    )
    rows = events_df.collect()

    def find_first_fetch(entry):
        fetches = (
            (row.micros - entry.micros, row.fetch_id)
            for row in rows
            if row.fetch_id and row.url == entry.url
        )
        return min(
            (fetch for fetch in fetches if 0 <= fetch[0] <= 2 * micros_per_minute),
            default=None,
        )

    expected = [
        (row.queue_id, row.url, find_first_fetch(row))
        for row in rows
        if row.queue_id is not None
    ]
    assert_rows(
        pages.join_first_fetch_within(events_df, 2 * micros_per_minute), expected
    )


def test_first_fetch_join_shuffles_unskewed_events_once(spark):
    events_df = make_queue_events(
        spark, 20_000, "concat('https://example.org/', id div 2)", "id"
    )
    assert count_shuffled_bytes(
        pages.join_first_fetch_within(events_df, 10)
    ) < 1.2 * count_shuffled_bytes(events_df.repartition("url"))


def test_first_fetch_join_splits_hot_url_across_tasks(spark):
    with settings(spark, TINY_PARTITION_SETTINGS):
        matched_df = pages.join_first_fetch_within(
            make_queue_events(spark, 40_000, "'hot'", "id * 1000000"), 10**6
        )
        partition_stats = (
            matched_df.groupBy(spark_partition_id())
            .agg(count("served").alias("rows"))
            .collect()
        )
    assert sum(stats.rows for stats in partition_stats) == 20_000
    assert max(stats.rows for stats in partition_stats) < 20_000 / 3
