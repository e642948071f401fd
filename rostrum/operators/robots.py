"""Crawl politeness: apply access rules (RFC 9309) and crawl delays from stored robots.txt files.

Only ``User-agent: *`` groups are assumed to apply to the crawler.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    format_string,
    greatest,
    lag,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    sort_array,
    split,
    struct,
    unix_micros,
    when,
)

from rostrum.functions.dates import MICROS_PER_SECOND
from rostrum.functions.urls import host_of, request_target
from rostrum.operators.pages import is_success
from rostrum.operators.skew import (
    lookup_join,
    minute_block,
    with_row_numbers,
    with_previous_value,
)
from rostrum.sources.workspace import materialize

DEFAULT_DELAY_SECONDS = 5.0

_DIRECTIVE = r"(?is)^[\s﻿]*(user-agent|allow|disallow|crawl-delay)\s*:([^#]*)"


def _parse_directives(robots_files: DataFrame) -> DataFrame:
    """Parse the ``field`` and ``value`` of each directive in a ``*`` group. Each window partition holds one file."""
    lines = robots_files.select(
        "host", posexplode(split("robots_txt", r"\r\n?|\n")).alias("line_no", "line")
    )
    directives = lines.select(
        "host",
        "line_no",
        lower(regexp_extract("line", _DIRECTIVE, 1)).alias("field"),
        btrim(regexp_extract("line", _DIRECTIVE, 2), lit(" \t")).alias("value"),
    ).filter(col("field") != "")

    host_window = Window.partitionBy("host").orderBy("line_no")
    is_user_agent = col("field") == "user-agent"
    is_group_start = is_user_agent & ~lag(is_user_agent, default=False).over(
        host_window
    )

    def last_matching_line_no(condition: Column) -> Column:
        return F.max(when(condition, col("line_no"))).over(host_window)

    in_wildcard_group = last_matching_line_no(
        is_user_agent & (col("value") == "*")
    ) >= last_matching_line_no(col("opens_group"))
    flagged = directives.withColumn("opens_group", is_group_start).withColumn(
        "applies", in_wildcard_group
    )
    return flagged.filter(col("applies") & ~is_user_agent).select(
        "host", "field", "value"
    )


def _rule_to_regex(pattern: Column) -> Column:
    """Convert a rule's path pattern to a regex, supporting ``*`` wildcards and a trailing ``$``.

    Atomic groups match each segment between wildcards at its first occurrence, avoiding catastrophic backtracking.
    """
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    anchored = regexp_replace(escaped, r"\\\$\z", r"\\z")
    return regexp_replace(anchored, r"\*+([^*]*)", "(?>.*?$1)")


def parse_host_policies(robots_files: DataFrame) -> DataFrame:
    """Return a nullable ``crawl_delay`` and a ``refusal`` regex combining all rules, per host with a ``*`` group.

    The regex tries rules in order of precedence: longest first, then Allow before Disallow. An Allow rule is
    zero-width and a Disallow rule consumes the leading slash, so only disallowed paths produce a non-empty match.
    """
    field, value = col("field"), col("value")
    is_allow = field == "allow"
    is_delay = field == "crawl-delay"
    branch = format_string(
        "(?=%s)%s", _rule_to_regex(value), when(is_allow, "").otherwise("/")
    )
    rule = when(
        ~is_delay & (value != ""),
        struct(octet_length(value), is_allow, branch.alias("branch")),
    )
    branches = sort_array(collect_list(rule), asc=False)["branch"]
    delay_seconds = when(
        is_delay & value.rlike(r"^[0-9]+(\.[0-9]+)?\z"), value.try_cast("double")
    )
    return (
        _parse_directives(robots_files)
        .groupBy("host")
        .agg(
            format_string("(?s)^(?:%s)", array_join(branches, "|")).alias("refusal"),
            F.max(delay_seconds).alias("crawl_delay"),
        )
    )


def with_permissions(
    df: DataFrame, robots_files: DataFrame, url: str = "url"
) -> DataFrame:
    """Add each URL's ``host``, an ``allowed`` flag, and the host's ``crawl_delay``.

    All three are null for a URL without a host. A URL is allowed if there is no robots.txt file or matching rule.
    """
    # Spark recompiles a regex whenever it differs from the previous row's. A sort-merge join clusters URLs by host.
    policies = parse_host_policies(robots_files).hint("merge")
    has_host = col("host").isNotNull()
    return lookup_join(df.withColumn("host", host_of(url)), policies, ["host"]).select(
        *df.columns,
        "host",
        when(has_host, regexp_substr(request_target(url), "refusal").isNull()).alias(
            "allowed"
        ),
        when(has_host, coalesce("crawl_delay", lit(DEFAULT_DELAY_SECONDS))).alias(
            "crawl_delay"
        ),
    )


def build_polite_schedule(
    queue: DataFrame, fetches: DataFrame, robots_files: DataFrame
) -> DataFrame:
    """Assign a per-host ``turn`` and start offset to each allowed queued URL that has no successful fetch yet."""
    queued_urls = (
        queue.filter(col("url").isNotNull())
        .groupBy("url")
        .agg(F.min("queue_id").alias("queue_id"))
    )
    pending_urls = queued_urls.join(
        fetches.filter(is_success()).select("url").distinct(), "url", "left_anti"
    )
    allowed_urls = materialize(
        with_permissions(pending_urls, robots_files).filter("allowed")
    )
    delay = greatest("crawl_delay", lit(DEFAULT_DELAY_SECONDS))
    return with_row_numbers(allowed_urls, ["host"], "queue_id", "turn").select(
        "url",
        "host",
        "turn",
        delay.alias("delay_s"),
        ((col("turn") - 1) * delay).alias("start_s"),
    )


def find_crawl_delay_violations(
    fetches: DataFrame, robots_files: DataFrame
) -> DataFrame:
    """Return the number of crawl delay violations and the shortest gap between consecutive fetches for each host."""
    # Aggregate fetches with the same timestamp: all but the first have a gap of zero.
    fetch_counts = (
        fetches.select(
            host_of("url").alias("host"),
            unix_micros("fetched_at").alias("micros"),
            "fetch_id",
        )
        .filter(col("host").isNotNull())
        .groupBy("host", "micros")
        .agg(count_distinct("fetch_id").alias("n"))
    )
    lagged = with_previous_value(
        fetch_counts, ["host"], ["micros"], minute_block("micros"), "micros", "previous"
    )
    gap_seconds = (col("micros") - col("previous")) / MICROS_PER_SECOND
    n_simultaneous = when(col("delay_s") > 0, col("n") - 1).otherwise(0)
    delays = parse_host_policies(robots_files).select(
        "host", col("crawl_delay").alias("delay_s")
    )
    return (
        lookup_join(lagged, delays, ["host"])
        .fillna({"delay_s": DEFAULT_DELAY_SECONDS})
        .groupBy("host", "delay_s")
        .agg(
            F.sum("n").alias("n_fetches"),
            (count_if(gap_seconds < col("delay_s")) + F.sum(n_simultaneous)).alias(
                "n_breaches"
            ),
            F.min(when(col("n") > 1, 0.0).otherwise(gap_seconds)).alias("min_gap_s"),
        )
    )
