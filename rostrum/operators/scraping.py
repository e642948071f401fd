"""Apply selectors to stored pages and convert the matches into records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from rostrum.functions.extraction import CustomExtractor, could_match, select_from_html
from rostrum.functions.lists import all_non_empty, record_count
from rostrum.functions.selectors import SUPPORTED, Selector, css, xpath
from rostrum.operators.pages import (
    get_attempted_urls,
    get_current_pages,
    get_current_pages_low_shuffle,
    prefilter_fetches,
    inner_join_pages,
)
from rostrum.operators.reshape import explode_cycled
from rostrum.operators.skew import lookup_join, with_row_numbers

Fields = Mapping[str, Selector]

# Default selectors for a statement's paragraphs, title and date in the standard site layout.
STATEMENT_FIELDS = {
    "text": css("#content_inner > article > p"),
    "title": xpath('//*[@id="content_inner"]/article/div[1]/div[2]/h1'),
    "date": css("#content_inner .price_color"),
}

# Columns of the sites table that hold per-site overrides of the default selectors.
SITE_SELECTORS = {"text": "text_css", "title": "title_xpath", "date": "date_css"}


def with_matches(
    pages: DataFrame,
    fields: Fields,
    overrides: Mapping[str, str] | None = None,
    extractors: Mapping[str, CustomExtractor] | None = None,
) -> DataFrame:
    """Replace ``html`` with an array of matches per field, the output of any custom ``extractors``, and ``error``."""
    other_cols = [name for name in pages.columns if name != "html"]
    parsed = pages.select(
        *other_cols,
        select_from_html("html", fields, overrides, extractors).alias("_matches"),
    )
    return parsed.select(*other_cols, "_matches.*")


def explode_matches(
    pages: DataFrame, selector: Selector, name: str, position: str
) -> DataFrame:
    """Return one row per page and matching element, with its value in ``name`` and 1-based index in ``position``."""
    other_cols = [column for column in pages.columns if column != "html"]
    matched = with_matches(
        pages.filter(could_match("html", selector)), {name: selector}
    )
    return matched.select(
        *other_cols, posexplode(name).alias(position, name)
    ).withColumn(position, col(position) + 1)


def extract_current_matches(
    fetches: DataFrame,
    selector: Selector,
    name: str,
    target_urls: DataFrame | None = None,
) -> DataFrame:
    """Return each current page's ``url`` and array of matches in ``name``, optionally limited to ``target_urls``.

    HTML that cannot match is set to null map-side, so it is neither shuffled nor parsed. A selector without IDs or
    classes cannot prune any pages; in that case, pages fetched only once are parsed without a shuffle.
    """
    pruned = fetches.withColumn(
        "html", when(could_match("html", selector), col("html"))
    )
    if target_urls is not None:
        pages = inner_join_pages(target_urls.select("url"), pruned)
    elif any(step.ids or step.classes for step in selector.steps):
        pages = get_current_pages(pruned)
    else:
        pages = get_current_pages_low_shuffle(pruned)
    return with_matches(pages, {name: selector}).select("url", name)


def scrape_pages(
    pages: DataFrame,
    fields: Fields = STATEMENT_FIELDS,
    overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Like :func:`with_matches`, but add ``n_records`` and a ``status`` that flags bad pages without failing the job.

    The status is ``empty_page``, ``missing_field``, ``misaligned`` or ``ok``. A page with an ``error`` has no fields.
    """
    matched = with_matches(
        pages.withColumn("_blank", coalesce(col("html") == "", lit(True))),
        fields,
        overrides,
    )
    status = (
        when(col("_blank"), "empty_page")
        .when(~all_non_empty(fields), "missing_field")
        .when(col("n_records") == 0, "misaligned")
        .otherwise("ok")
    )
    return (
        matched.withColumn("n_records", record_count(fields))
        .withColumn("status", status)
        .drop("_blank")
    )


def scrape_urls(
    urls: DataFrame, fetches: DataFrame, fields: Fields = STATEMENT_FIELDS
) -> DataFrame:
    """Add the scrape result for each row's ``url``. Input URLs must be unique.

    Rows without a page have the status ``no_url``, ``not_fetched`` or ``fetch_failed``.
    """
    pages = get_attempted_urls(fetches).select(
        "url", "fetch_id", "html", lit(True).alias("_attempted")
    )
    status = (
        when(col("url").isNull(), "no_url")
        .when(col("_attempted").isNull(), "not_fetched")
        .when(col("fetch_id").isNull(), "fetch_failed")
        .otherwise(col("status"))
    )
    return (
        scrape_pages(urls.join(pages, "url", "left"), fields)
        .withColumn("status", status)
        .drop("_attempted")
    )


def _scrape_distinct_urls(
    entries: DataFrame, fetches: DataFrame, fields: Fields
) -> DataFrame:
    return scrape_urls(
        entries.select("url").distinct(), prefilter_fetches(fetches, entries), fields
    )


def scrape_entries(
    entries: DataFrame, fetches: DataFrame, fields: Fields = STATEMENT_FIELDS
) -> DataFrame:
    """Like :func:`scrape_urls`, but allow duplicate URLs. Each page is parsed only once."""
    return lookup_join(
        entries, _scrape_distinct_urls(entries, fetches, fields), ["url"]
    )


def explode_records(scraped: DataFrame, fields: Fields = STATEMENT_FIELDS) -> DataFrame:
    """Explode scraped pages into records numbered by ``record_no``. Failed pages produce no rows."""
    return explode_cycled(
        scraped.drop("status", "n_records", "error"), {name: name for name in fields}
    )


def scrape_entry_records(
    entries: DataFrame, fetches: DataFrame, fields: Fields = STATEMENT_FIELDS
) -> DataFrame:
    """Scrape the current page for each entry's ``url`` and return one row per entry and record."""
    matched = with_matches(
        inner_join_pages(entries.select("url"), prefilter_fetches(fetches, entries)),
        fields,
    )
    return explode_records(
        lookup_join(
            entries, matched.filter(record_count(fields) > 0), ["url"], "inner"
        ),
        fields,
    )


def find_failed_entries(
    queue: DataFrame, fetches: DataFrame, fields: Fields = STATEMENT_FIELDS
) -> DataFrame:
    """Return queue entries that produce no records, with their ``status`` and per-site position, ``link_no``.

    The result keeps all the queue's columns, so it can be used as the queue for the next run.
    """
    entries = queue.drop("link_no", "status")
    failures = (
        _scrape_distinct_urls(entries, fetches, fields)
        .filter(col("status") != "ok")
        .select("url", "status")
    )
    return lookup_join(
        with_row_numbers(entries, ["site_id"], "queue_id", "link_no"),
        failures,
        ["url"],
        "inner",
    )


def scrape_with_site_selectors(
    queue: DataFrame, sites: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Like :func:`scrape_entry_records`, but apply per-site selector overrides where present.

    Entries for a site with an unsupported selector produce no records; see :func:`unsupported_selectors`.
    """
    selector_cols = list(SITE_SELECTORS.values())
    entries = queue.join(sites.select("site_id", *selector_cols), "site_id", "left")
    pages = inner_join_pages(
        entries.select("url", *selector_cols), prefilter_fetches(fetches, queue)
    )
    matched = with_matches(pages, STATEMENT_FIELDS, SITE_SELECTORS).filter(
        record_count(STATEMENT_FIELDS) > 0
    )
    return explode_records(
        lookup_join(entries, matched, ["url", *selector_cols], "inner").drop(
            *selector_cols
        )
    )


def unsupported_selectors(sites: DataFrame) -> DataFrame:
    """Return one row per site and ``field`` whose ``selector`` override uses unsupported syntax."""

    def check_selector(field: str, column: str) -> Column:
        is_supported = col(column).rlike(
            rf"^{SUPPORTED[STATEMENT_FIELDS[field].syntax]}\z"
        )
        return struct(
            lit(field).alias("field"),
            col(column).alias("selector"),
            is_supported.alias("supported"),
        )

    checks = array(
        *(check_selector(field, column) for field, column in SITE_SELECTORS.items())
    )
    return (
        sites.select("site_id", inline(checks))
        .filter(~col("supported"))
        .drop("supported")
    )
