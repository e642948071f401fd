"""Monitor selector health and content changes across repeated fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    when,
)

from rostrum.functions.dates import utc_day
from rostrum.functions.extraction import could_match
from rostrum.functions.lists import all_non_empty
from rostrum.functions.selectors import Selector, css
from rostrum.functions.text import fingerprint
from rostrum.functions.urls import host_of
from rostrum.operators.pages import FETCH_ORDER, is_success
from rostrum.operators.scraping import STATEMENT_FIELDS, Fields, with_matches
from rostrum.operators.skew import (
    with_previous_value,
    with_running_count,
    with_range_blocks,
)

# Distinguishes statement pages from listing and error pages.
STATEMENT_MARKER = css("#content_inner", attribute="id")


def compute_daily_selector_health(
    fetches: DataFrame,
    fields: Fields = STATEMENT_FIELDS,
    marker: Selector = STATEMENT_MARKER,
) -> DataFrame:
    """Count the statement pages where each selector had no match, per host and UTC day.

    ``alert`` is true on days when the share of complete pages drops below 50%.
    """
    pages = fetches.filter(is_success() & could_match("html", marker)).select(
        "fetch_id",
        host_of("url").alias("host"),
        utc_day("fetched_at").alias("day"),
        "html",
    )
    matched = with_matches(
        pages.filter(col("host").isNotNull()), {**fields, "marker": marker}
    )
    flags = {
        **{f"n_no_{name}": array_size(name) == 0 for name in fields},
        "n_complete": all_non_empty(fields),
    }
    daily_counts = (
        matched.filter(array_size("marker") > 0)
        .select(
            "fetch_id",
            "host",
            "day",
            *(flag.alias(name) for name, flag in flags.items()),
        )
        .distinct()
        .groupBy("host", "day")
        .agg(
            count("*").alias("n_pages"), *(count_if(name).alias(name) for name in flags)
        )
    )
    # There is one row per host and day, so window partitions stay small regardless of page count.
    is_healthy = 2 * col("n_complete") >= col("n_pages")
    was_healthy = lag(is_healthy, default=False).over(
        Window.partitionBy("host").orderBy("day")
    )
    return daily_counts.withColumn("alert", was_healthy & ~is_healthy)


def build_revision_history(
    fetches: DataFrame, content_selector: Selector = STATEMENT_FIELDS["text"]
) -> DataFrame:
    """Collapse each URL's consecutive fetches with identical content into revisions with validity intervals."""
    pages = fetches.filter(is_success() & could_match("html", content_selector)).select(
        "url", *FETCH_ORDER, "html"
    )
    matched = with_matches(pages, {"content": content_selector})
    snapshots = matched.select(
        "url",
        *FETCH_ORDER,
        array_size("content").alias("n_paragraphs"),
        fingerprint("content").alias("wording"),
    )
    snapshots = with_range_blocks(
        snapshots.filter(col("n_paragraphs") > 0).distinct(),
        ["url"],
        FETCH_ORDER,
        "block",
    )

    block = col("block")
    lagged = with_previous_value(
        snapshots, ["url"], FETCH_ORDER, block, "wording", "previous"
    )
    flagged = lagged.withColumn("opens", ~col("wording").eqNullSafe(col("previous")))
    numbered = with_running_count(
        flagged, ["url"], FETCH_ORDER, block, col("opens"), "revision_no"
    )

    # Duplicate each revision's first fetch into the previous revision to supply its valid_to.
    is_closing = col("closes")
    exploded = numbered.withColumn(
        "closes", explode(array_distinct(array(lit(False), "opens")))
    )
    is_opening = col("opens") & ~is_closing
    return (
        exploded.groupBy(
            "url",
            (col("revision_no") - is_closing.cast("int"))
            .cast("int")
            .alias("revision_no"),
        )
        .agg(
            F.max(when(is_opening, col("fetch_id"))).alias("first_fetch_id"),
            F.max(when(is_opening, col("fetched_at"))).alias("valid_from"),
            F.max(when(is_closing, col("fetched_at"))).alias("valid_to"),
            count_if(~is_closing).alias("n_fetches"),
            F.max(when(is_opening, col("n_paragraphs"))).alias("n_paragraphs"),
        )
        .filter(col("n_fetches") > 0)
    )
