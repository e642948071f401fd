"""Deduplicate the fetch log to one current page per URL.

A URL's current page is its latest fetch with status 200. URLs are compared exactly and redirects are not followed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    lit,
    struct,
    when,
    xxhash64,
)

from rostrum.operators.bloom import BloomFilter, build_bloom_filter
from rostrum.operators.skew import (
    build_hot_key_predicate,
    latest_per_key,
    lookup_join,
    minute_block,
    with_previous_value,
    sort_prefix,
)

FETCH_ORDER = ("fetched_at", "fetch_id")

REDIRECT_STATUSES = (301, 302, 303, 307, 308)
GONE_STATUSES = (404, 410)


def is_success() -> Column:
    """Return whether a fetch has HTTP status 200."""
    return col("status") == 200


def is_redirect() -> Column:
    """Return whether a fetch has a redirect status and a target URL."""
    return col("status").isin(*REDIRECT_STATUSES) & col("redirect_to").isNotNull()


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return each URL's latest fetch of any status, without its HTML."""
    return latest_per_key(fetches.drop("html"), ["url"], FETCH_ORDER)


def prefilter_fetches(fetches: DataFrame, target_urls: DataFrame) -> DataFrame:
    """Prefilter to each target URL's latest successful fetch, or its latest fetch if none succeeded.

    The fetches are selected using a narrow projection. A Bloom filter of their IDs then drops unrelated and
    superseded fetches map-side, however large ``target_urls`` is. A few false positives may remain, but they do
    not change any target URL's current page.
    """
    precedence = struct(is_success().eqNullSafe(True), *FETCH_ORDER)
    candidates = fetches.select("url", precedence.alias("precedence"))
    combined = candidates.unionByName(
        target_urls.select("url", lit(True).alias("wanted")), allowMissingColumns=True
    )
    by_url = combined.groupBy(sort_prefix("url"), "url")
    selected = by_url.agg(
        F.max("precedence").alias("best"), F.max("wanted").alias("wanted")
    ).filter("wanted")
    return BloomFilter(selected.select("best.fetch_id"), target_urls.count()).passing(
        fetches, "fetch_id"
    )


def get_current_pages(fetches: DataFrame) -> DataFrame:
    """Return the ``fetch_id``, ``fetched_at`` and ``html`` of each URL's latest successful fetch.

    HTML is shuffled once, after partial aggregation has dropped the superseded fetches within each partition.
    """
    return latest_per_key(
        fetches.filter(is_success()).select("url", *FETCH_ORDER, "html"),
        ["url"],
        FETCH_ORDER,
    )


def get_current_pages_low_shuffle(fetches: DataFrame) -> DataFrame:
    """Like :func:`get_current_pages`, but shuffle HTML only for URLs with multiple successful fetches.

    A bounded-size Bloom filter identifies those URLs map-side. False positives are shuffled unnecessarily but do
    not affect the result.
    """
    successes = fetches.filter(is_success()).withColumn("url_hash", xxhash64("url"))
    refetched_filter = build_bloom_filter(
        successes.groupBy("url_hash").count().filter("count > 1").drop("count")
    )
    latest = get_current_pages(refetched_filter.passing(successes, "url_hash"))
    return (
        refetched_filter.failing(successes, "url_hash")
        .select(*latest.columns)
        .unionByName(latest)
    )


def inner_join_pages(target_urls: DataFrame, fetches: DataFrame) -> DataFrame:
    """Deduplicate ``target_urls`` and inner join the current page's ``html`` on ``url``."""
    # Avoid a semi join: Spark might push it below the aggregation and send all fetches of a hot URL to one task.
    return target_urls.distinct().join(
        get_current_pages(fetches).select("url", "html"), "url"
    )


def get_attempted_urls(fetches: DataFrame) -> DataFrame:
    """Like :func:`get_current_pages`, but include URLs with no successful fetch, with null page columns."""
    page = F.max(when(is_success(), struct(*FETCH_ORDER, "html")))
    return fetches.groupBy("url").agg(page.alias("page")).select("url", "page.*")


def left_join_pages(entries: DataFrame, fetches: DataFrame) -> DataFrame:
    """Left join the current page on ``url`` and add ``n_attempts``, the URL's fetch count across all statuses."""
    attempt_counts = fetches.groupBy("url").agg(
        count_distinct("fetch_id").alias("n_attempts")
    )
    page_lookup = attempt_counts.join(
        get_current_pages(prefilter_fetches(fetches, entries)), "url", "left"
    )
    return lookup_join(entries, page_lookup, ["url"]).fillna({"n_attempts": 0})


def _fetch_time_struct() -> Column:
    return when(col("fetch_id").isNotNull(), struct("micros", "fetch_id"))


def _next_fetch_by_url(events: DataFrame) -> DataFrame:
    """Find each queue entry's ``next`` fetch with a single shuffle, processing all of a URL's events in one task."""
    lookahead_window = Window.partitionBy("url").orderBy(desc("micros"))
    next_fetches = events.select(
        "queue_id",
        "url",
        "micros",
        F.min(_fetch_time_struct()).over(lookahead_window).alias("next"),
    )
    return next_fetches.filter(col("queue_id").isNotNull())


def _next_fetch_in_blocks(events: DataFrame) -> DataFrame:
    """Find each queue entry's ``next`` fetch, spreading a URL's events across tasks at the cost of extra shuffles."""
    timestamps = events.groupBy("micros", "url").agg(
        F.min("fetch_id").alias("fetch_id")
    )
    timeline = timestamps.withColumns(
        {"fetch": _fetch_time_struct(), "ago": -col("micros")}
    )
    backfilled = with_previous_value(
        timeline, ["url"], ["ago"], minute_block("ago"), "fetch", "later"
    )
    next_fetches = backfilled.select(
        "url", "micros", coalesce("fetch", "later").alias("next")
    )
    entries = events.filter(col("queue_id").isNotNull()).select(
        "queue_id", "url", "micros"
    )
    return lookup_join(entries, next_fetches, ["url", "micros"])


def join_first_fetch_within(events: DataFrame, max_wait_micros: int) -> DataFrame:
    """As-of join each queue entry to its URL's first fetch at or after the entry's time, within ``max_wait_micros``.

    ``events`` has a ``url``, a timestamp in ``micros``, and either a ``queue_id`` or a ``fetch_id``. The result has
    one row per entry, where ``served`` is null or a struct of ``wait_micros`` and ``fetch_id``. Each URL's timestamps
    are scanned once in descending order, avoiding a many-to-many join of entries and fetches. Only hot URLs are
    split into blocks for the scan. ``events`` is read several times, so pass a materialized DataFrame.
    """
    is_hot = build_hot_key_predicate(events, ["url"])
    entries = _next_fetch_by_url(events.filter(~is_hot)).unionByName(
        _next_fetch_in_blocks(events.filter(is_hot))
    )
    wait_micros = (col("next.micros") - col("micros")).alias("wait_micros")
    served = when(
        wait_micros <= max_wait_micros, struct(wait_micros, "next.fetch_id")
    ).alias("served")
    return entries.select("queue_id", "url", served)
