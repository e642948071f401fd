"""Page discovery: listing URLs, link extraction, redirect resolution and link graph traversal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_and,
    bool_or,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    sequence,
    struct,
    when,
)

from rostrum.functions.lists import with_pushdown_barrier
from rostrum.functions.selectors import Selector, css
from rostrum.functions.text import trim_whitespace
from rostrum.functions.urls import (
    is_web_url,
    resolve_link,
    prefix_link,
    remove_dot_segments,
)
from rostrum.operators import graph
from rostrum.operators.pages import (
    get_current_pages,
    get_latest_fetches,
    inner_join_pages,
    is_redirect,
)
from rostrum.operators.scraping import (
    STATEMENT_FIELDS,
    Fields,
    extract_current_matches,
    scrape_pages,
    with_matches,
)
from rostrum.operators.skew import lookup_join
from rostrum.sources.workspace import materialize

# Link selectors for the default listing layout.
STATEMENT_LINKS = css("#default .image_container a", attribute="href")
NEXT_LINKS = css("li.next a", attribute="href")
ALL_LINKS = css("a", attribute="href")

PAGES_PER_RANGE = 10_000


def _build_listing_url(page_no_col: str) -> Column:
    return concat("prefix", col(page_no_col).cast("string"), "suffix")


def generate_listing_pages(sites: DataFrame) -> DataFrame:
    """Return one row per site and ``page_no`` in its range, with the ``url``. Open-ended and empty ranges yield no rows.

    Long ranges are chunked and repartitioned before being exploded, so no single task expands a whole archive.
    """
    first = col("first_page").cast("bigint")
    last = col("last_page").cast("bigint")
    ranges = sites.filter(first <= last).withColumn(
        "start", explode(sequence(first, last, lit(PAGES_PER_RANGE)))
    )
    ranges = ranges.repartition(
        sites.sparkSession.sparkContext.defaultParallelism, "site_id", "start"
    )
    page_numbers = sequence(
        "start", least(last, col("start") + (PAGES_PER_RANGE - 1))
    ).cast("array<int>")
    pages = ranges.withColumn("page_no", explode(page_numbers))
    return pages.select(
        "site_id", "page_no", _build_listing_url("page_no").alias("url"), "link_base"
    )


def _extract_listing_hrefs(
    sites: DataFrame, fetches: DataFrame, selector: Selector
) -> DataFrame:
    """Return the fetched listing pages with their ``hrefs``. A page shared by several sites is parsed once."""
    # Spark estimates the exploded ranges to be as small as the sites table, so hint a merge join to prevent a broadcast.
    listings = generate_listing_pages(sites).hint("merge")
    return lookup_join(
        listings,
        extract_current_matches(fetches, selector, "hrefs", listings),
        ["url"],
        "inner",
    )


def _explode_links(listings: DataFrame) -> DataFrame:
    links = listings.select(
        "site_id", "page_no", "link_base", posexplode("hrefs").alias("index", "href")
    )
    url = prefix_link(col("link_base"), col("href"))
    return links.select(
        "site_id",
        "page_no",
        (col("index") + 1).alias("link_no"),
        "href",
        url.alias("url"),
    )


def extract_listing_links(
    sites: DataFrame, fetches: DataFrame, selector: Selector = STATEMENT_LINKS
) -> DataFrame:
    """Return one row per link on each site's listing pages, with its ``link_no``, ``href`` and full ``url``."""
    return _explode_links(_extract_listing_hrefs(sites, fetches, selector))


def deduplicate_links(links: DataFrame) -> DataFrame:
    """Return the distinct non-null link URLs for each site."""
    return links.select("site_id", "url").filter(col("url").isNotNull()).distinct()


def find_queue_gaps(
    queue: DataFrame, sites: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return URLs found in only one of a site's queue and listing pages. ``gap`` is ``not_queued`` or ``not_listed``."""
    listed = extract_listing_links(sites, fetches).select(
        "site_id", "url", lit(True).alias("listed")
    )
    queued = queue.select("site_id", "url", lit(False).alias("listed"))
    gap = when(bool_and("listed"), "not_queued").when(~bool_or("listed"), "not_listed")
    return (
        listed.unionByName(queued)
        .groupBy("site_id", "url")
        .agg(gap.alias("gap"))
        .dropna()
    )


def compute_scrape_funnel(
    sites: DataFrame, fetches: DataFrame, fields: Fields = STATEMENT_FIELDS
) -> DataFrame:
    """Return per-site counts for each scraping stage, from listing URLs to extracted records."""
    listings = materialize(
        _extract_listing_hrefs(sites, fetches, STATEMENT_LINKS).drop("url")
    )
    links = deduplicate_links(_explode_links(listings))
    record_counts = scrape_pages(
        inner_join_pages(links.select("url"), fetches), fields
    ).select("url", "n_records")
    listing_stats = listings.groupBy("site_id").agg(count("*").alias("n_listing_pages"))
    link_stats = (
        lookup_join(links, record_counts, ["url"])
        .groupBy("site_id")
        .agg(
            count("*").alias("n_links"),
            count("n_records").alias("n_link_pages"),
            count_if(col("n_records") > 0).alias("n_scraped"),
            F.sum("n_records").alias("n_records"),
        )
    )
    n_urls = greatest(col("last_page").cast("bigint") - col("first_page") + 1, lit(0))
    expected_counts = sites.select("site_id", n_urls.alias("n_listing_urls"))
    return (
        expected_counts.join(listing_stats, "site_id", "left")
        .join(link_stats, "site_id", "left")
        .fillna(0)
    )


def resolve_link_targets(links: DataFrame) -> DataFrame:
    """Replace each ``href`` with its ``target``, resolved against the page's ``url``."""
    href, target = col("href"), col("target")
    resolved_links = links.withColumn("href", trim_whitespace(href)).withColumn(
        "target", resolve_link(col("url"), href)
    )
    # A link with an empty path inherits the page's path without normalization.
    normalized_target = when(
        href.rlike("^[^?#]"), remove_dot_segments(target)
    ).otherwise(target)
    return resolved_links.withColumn(
        "target", with_pushdown_barrier(normalized_target)
    ).drop("href")


def extract_page_links(fetches: DataFrame) -> DataFrame:
    """Return one row per page and linked web URL, with ``n_links`` and whether the target was ``fetched``."""
    # Partitioning by URL lets links be counted without another shuffle. The arrays are far smaller than the
    # exploded rows, so set the partition count explicitly to stop Spark from coalescing partitions.
    n_partitions = int(fetches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = extract_current_matches(fetches, ALL_LINKS, "hrefs").repartition(
        n_partitions, "url"
    )
    hrefs = pages.select("url", explode("hrefs").alias("href"))
    targets = resolve_link_targets(hrefs).filter(is_web_url(col("target")))
    link_counts = targets.groupBy("url", "target").agg(count("*").alias("n_links"))
    fetched = (
        fetches.select(col("url").alias("target"))
        .distinct()
        .withColumn("fetched", lit(True))
    )
    return lookup_join(link_counts, fetched, ["target"]).fillna({"fetched": False})


def _join_on_link_base(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Join each page to every ``link_base`` its URL starts with, using an equi-join on URL prefixes."""
    bases = sites.select("link_base").distinct()
    base_lengths = bases.agg(collect_set(length("link_base"))).scalar()
    exploded = pages.withColumn("lengths", base_lengths).withColumn(
        "length", explode("lengths")
    )
    prefixes = exploded.filter(col("length") <= length("url")).withColumn(
        "link_base", left("url", "length")
    )
    return lookup_join(
        prefixes.drop("lengths", "length"), bases, ["link_base"], "left_semi"
    )


def traverse_next_links(
    sites: DataFrame, fetches: DataFrame, selector: Selector = NEXT_LINKS
) -> DataFrame:
    """Follow next-page links from each site's first listing page and return the visited pages, numbered by ``step``.

    Relative links resolve against the site's ``link_base``, so edges are built per base for the pages under it,
    and once across all sites for absolute links. A relative link on a page outside the site's base has no
    precomputed edge, so the traversal stops there and resumes in the next iteration.
    """
    parsed = extract_current_matches(fetches, selector, "hrefs")
    pages = materialize(
        parsed.select("url", get(array_compact("hrefs"), 0).alias("href"))
    )
    pages_with_next = pages.filter(col("href").isNotNull())
    next_url = prefix_link(col("link_base"), col("href"))

    def build_node_key(url: Column) -> Column:
        return struct(
            url.alias("url"),
            when(url.startswith(col("link_base")), col("link_base")).alias("base"),
        )

    edges = _join_on_link_base(pages_with_next, sites).unionByName(
        pages_with_next.filter(is_web_url(col("href"))), allowMissingColumns=True
    )
    pointers = materialize(
        edges.select(
            build_node_key(col("url")).alias("node"),
            build_node_key(next_url).alias("target"),
        )
    )

    site_cols = ["site_id", "link_base"]
    frontier = sites.select(
        *site_cols, _build_listing_url("first_page").alias("url"), lit(1).alias("step")
    ).dropna(subset="url")
    visited = frontier.limit(0)
    while not frontier.isEmpty():
        start_nodes = frontier.select(
            struct(*site_cols, "step").alias("source"),
            build_node_key(col("url")).alias("node"),
        )
        step = (col("source.step") + col("distance")).cast("int").alias("step")
        reached = graph.traverse_chains(start_nodes, pointers).select(
            "source.site_id", "source.link_base", "node.url", step
        )
        visited = materialize(
            visited.unionByName(reached)
            .groupBy(*site_cols, "url")
            .agg(F.min("step").alias("step"))
        )
        next_pages = visited.join(pages_with_next, "url").select(
            *site_cols, next_url.alias("url"), (col("step") + 1).alias("step")
        )
        frontier = lookup_join(
            next_pages,
            visited.select("site_id", "url"),
            ["site_id", "url"],
            "left_anti",
        )
    return visited.join(pages, "url", "left_semi").select("site_id", "step", "url")


def resolve_redirect_chains(fetches: DataFrame) -> DataFrame:
    """Follow each URL whose latest fetch is a redirect. The ``outcome`` is ``resolved``, ``unfetched`` or ``loop``."""
    latest_fetches = get_latest_fetches(fetches)
    chain_ends = graph.resolve_chain_ends(
        latest_fetches.filter(is_redirect())
        .select("url", "redirect_to")
        .toDF("node", "target")
    )
    target_fetches = latest_fetches.select(
        col("url").alias("target"), "fetch_id", "status"
    )
    outcome = (
        when(col("target").isNull(), "loop")
        .when(col("fetch_id").isNull(), "unfetched")
        .otherwise("resolved")
    )
    return lookup_join(chain_ends, target_fetches, ["target"]).select(
        col("node").alias("url"),
        outcome.alias("outcome"),
        col("target").alias("final_url"),
        col("hops").cast("int").alias("n_hops"),
        col("status").alias("final_status"),
    )


def _build_link_edges(fetches: DataFrame, urls: DataFrame) -> DataFrame:
    """Return one edge per ``node`` and other linked page, with the link's position (``place``) and a ``next`` flag."""
    parsed = with_matches(
        get_current_pages(fetches), {"hrefs": ALL_LINKS, "next": NEXT_LINKS}
    )
    next_href = get(array_compact("next"), 0).alias("next")
    hrefs = parsed.select("url", next_href, posexplode("hrefs").alias("place", "href"))
    links = (
        resolve_link_targets(
            hrefs.withColumn("next", col("next").eqNullSafe(col("href")))
        )
        .filter(col("target") != col("url"))
        .groupBy(col("url").alias("node"), "target")
        .agg(F.min("place").alias("place"), F.max("next").alias("next"))
    )
    return lookup_join(links, urls.toDF("target"), ["target"], "left_semi")


def _select_chain_edges(links: DataFrame) -> DataFrame:
    """Select the outgoing link of each page that is most likely to lie on a long path.

    Prefer the next-page link, then the same URL pattern with a higher number, then the target with the lowest in-degree.
    """
    node, target = col("node"), col("target")
    same_pattern = regexp_replace(node, "[0-9]+", "") == regexp_replace(
        target, "[0-9]+", ""
    )
    node_sort_key, target_sort_key = (
        struct(length(url).alias("length"), url.alias("url")) for url in (node, target)
    )
    priority = struct(
        "next",
        when(same_pattern & (target_sort_key > node_sort_key), target_sort_key),
        -col("count"),
        -col("place"),
    )
    links_with_in_degree = lookup_join(
        links, links.groupBy("target").count(), ["target"]
    )
    return links_with_in_degree.groupBy("node").agg(
        max_by(target, priority).alias("target")
    )


def compute_click_depths(sites: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return each page's minimum click depth from any site's first listing page and that site; nulls if unreachable."""
    urls = get_current_pages(fetches).select("url")
    links = materialize(_build_link_edges(fetches, urls))
    first_pages = sites.select("site_id", _build_listing_url("first_page").alias("url"))
    start_nodes = lookup_join(first_pages, urls, ["url"], "left_semi").toDF(
        "source", "node"
    )
    reached = graph.find_nearest_sources(
        start_nodes, links, _select_chain_edges(links)
    ).select(
        col("node").alias("url"),
        col("distance").cast("int").alias("depth"),
        col("source").alias("site_id"),
    )
    return urls.join(reached, "url", "left")
