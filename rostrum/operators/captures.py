"""Extract paginated tables from pages captured during browser sessions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    nullif,
    posexplode_outer,
    struct,
    when,
)

from rostrum.functions.lists import all_non_empty, all_same_length
from rostrum.functions.selectors import xpath
from rostrum.functions.text import trim_whitespace
from rostrum.operators.reshape import explode_aligned
from rostrum.operators.scraping import Fields, with_matches
from rostrum.operators.skew import lookup_join
from rostrum.sources.workspace import materialize

CAPTURE_KEY = ("session_id", "page_no")

# XPath selectors for the columns of the speaker ranking table.
RANKING_COLUMNS = {
    "rank": xpath('//*[@id="list"]/table/tbody/tr/td[1]'),
    "name": xpath('//*[@id="list"]/table/tbody/tr/td[2]/div/div/div[2]/div[1]/span/a'),
}


class TableRows(NamedTuple):
    """The ``rows`` of a scraped table, and the captures ``refused`` because their columns differ in length."""

    rows: DataFrame
    refused: DataFrame


def extract_column_lists(
    captures: DataFrame, columns: Fields = RANKING_COLUMNS
) -> DataFrame:
    """Return distinct captures with their flags and an array of cell texts per column (empty for failed captures).

    Pages are parsed before deduplication, so the HTML is never shuffled.
    """
    html = when(~col("failed"), col("html")).alias("html")
    pages = captures.select(*CAPTURE_KEY, "has_next", "failed", html)
    return with_matches(pages, columns).drop("error").distinct()


def _truncate_at_session_end(captures: DataFrame, is_failed: Column) -> DataFrame:
    """Keep each session's captures before its first failure, up to and including its first page with no next page.

    The cutoff is a per-session minimum, which avoids sorting a long session in a single task.
    """
    page_no = col("page_no").cast("bigint")
    cutoff = when(is_failed, page_no - 1).when(
        ~col("has_next").eqNullSafe(True), page_no
    )
    cutoffs = captures.groupBy("session_id").agg(F.min(cutoff).alias("_end"))
    return (
        lookup_join(captures, cutoffs, ["session_id"])
        .filter(coalesce(page_no <= col("_end"), lit(True)))
        .drop("_end")
    )


def filter_collected_captures(captures: DataFrame) -> DataFrame:
    """Return the captures collected before each session ended, using only flags. ``is_last`` marks the final one."""
    collected = _truncate_at_session_end(
        captures.dropDuplicates(list(CAPTURE_KEY)), col("failed")
    )
    last_pages = collected.groupBy("session_id").agg(F.max("page_no").alias("_last"))
    flagged = lookup_join(collected, last_pages, ["session_id"]).withColumn(
        "is_last", col("page_no") == col("_last")
    )
    return flagged.drop("_last")


def session_progress(captures: DataFrame) -> DataFrame:
    """Return each session's pagination ``state``, using only the flags of consecutive pages starting at 1.

    A session is ``waiting`` at a missing page, ``failed`` at a failed capture, and ``finished`` after a page with
    no next page. ``n_kept`` counts the pages collected and ``n_unused`` counts the session's other captures.
    """
    flags = captures.select(*CAPTURE_KEY, "captured_at", "has_next", "failed")
    pages = flags.withColumn("page_no", col("page_no").cast("bigint")).distinct()
    # For each position (0 is before the first page), combine its capture with the next page's failed flag.
    page_no = col("page_no")
    position = col("place")
    positions = (
        pages.withColumn(
            "place", explode(array_distinct(array(page_no, page_no - 1, lit(0))))
        )
        .groupBy("session_id", "place")
        .agg(
            count_if(page_no == position).alias("n_captures"),
            F.max(when(page_no == position, col("captured_at"))).alias("captured_at"),
            F.max(when(page_no == position, col("has_next"))).alias("has_next"),
            F.max(when(page_no == position + 1, col("failed"))).alias("next_failed"),
        )
    )
    state = (
        when((position > 0) & ~col("has_next").eqNullSafe(True), "finished")
        .when(col("next_failed").isNull(), "waiting")
        .when(col("next_failed"), "failed")
    )
    cutoff = struct(
        position,
        state.alias("state"),
        when(position > 0, col("captured_at")).alias("last_kept_at"),
    )
    sessions = positions.groupBy("session_id").agg(
        F.min(when((position >= 0) & state.isNotNull(), cutoff)).alias("stop"),
        F.sum("n_captures").alias("n_captures"),
    )
    return sessions.select(
        "session_id",
        "stop.state",
        col("stop.place").cast("int").alias("n_kept"),
        (col("n_captures") - col("stop.place")).cast("int").alias("n_unused"),
        "stop.last_kept_at",
    )


def _find_length_mismatches(column_lists: DataFrame, columns: Fields) -> DataFrame:
    lengths = (array_size(name).alias(f"n_{name}") for name in columns)
    return column_lists.filter(~all_same_length(columns)).select(*CAPTURE_KEY, *lengths)


def _explode_cells(column_lists: DataFrame, columns: Fields) -> DataFrame:
    aligned = column_lists.filter(all_same_length(columns)).select(
        *CAPTURE_KEY, *columns
    )
    return explode_aligned(aligned, {name: name for name in columns})


def table_rows(captures: DataFrame, columns: Fields = RANKING_COLUMNS) -> TableRows:
    """Extract table rows from all successful captures, validating each capture independently."""
    column_lists = materialize(
        extract_column_lists(captures.filter(~col("failed")), columns)
    )
    return TableRows(
        _explode_cells(column_lists, columns),
        _find_length_mismatches(column_lists, columns),
    )


def extract_session_rows(
    captures: DataFrame, columns: Fields = RANKING_COLUMNS
) -> TableRows:
    """Extract the table rows that each session collected before it ended.

    A page with an empty column counts as a failure and ends the session. If a collected page has mismatched column
    lengths, the whole session is dropped because its values may be misaligned.
    """
    column_lists = materialize(extract_column_lists(captures, columns))
    collected = _truncate_at_session_end(
        column_lists, col("failed") | ~all_non_empty(columns)
    )
    rejected = _find_length_mismatches(collected, columns)
    valid = lookup_join(
        collected, rejected.select("session_id").distinct(), ["session_id"], "left_anti"
    )
    return TableRows(_explode_cells(valid, columns), rejected)


def audit_rankings(captures: DataFrame) -> DataFrame:
    """Count each session's unparseable ranks, duplicate ranks and missing ranks below its maximum."""
    column_lists = extract_column_lists(captures, {"rank": RANKING_COLUMNS["rank"]})
    cells = column_lists.select(
        "session_id", "failed", posexplode_outer("rank").alias("index", "cell")
    )
    text = trim_whitespace("cell")
    rank = nullif(when(text.rlike(r"^[0-9]{1,9}\z"), text.try_cast("bigint")), lit(0))
    sessions = (
        cells.withColumn("rank", rank)
        .groupBy("session_id")
        .agg(
            count_if(~col("failed") & (coalesce("index", lit(0)) == 0)).alias(
                "n_captures"
            ),
            count("cell").alias("n_cells"),
            count("rank").alias("n_readable"),
            count_distinct("rank").alias("n_distinct"),
            F.max("rank").alias("max_rank"),
        )
    )
    return sessions.select(
        "session_id",
        "n_captures",
        "n_cells",
        (col("n_cells") - col("n_readable")).alias("n_unreadable"),
        "max_rank",
        (col("n_readable") - col("n_distinct")).alias("n_repeated"),
        (coalesce("max_rank", lit(0)) - col("n_distinct")).alias("n_missing"),
    )
