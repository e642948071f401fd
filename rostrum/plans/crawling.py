"""Crawl planning and monitoring jobs: link extraction, robots.txt rules, redirects and reachability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rostrum.operators import links, monitoring, pages, reshape, robots
from rostrum.sources.tables import read_table


def listing_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the URL of every listing page in each site's page range."""
    return links.generate_listing_pages(
        read_table(spark, data_dir, "crawl_sites")
    ).drop("link_base")


def harvest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract statement links from every stored listing page as absolute URLs."""
    return links.extract_listing_links(
        read_table(spark, data_dir, "crawl_sites"),
        read_table(spark, data_dir, "fetched_pages"),
    )


def queue_listing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links missing from the manually maintained queue, and queued URLs that no listing page links to."""
    queue_df = read_table(spark, data_dir, "link_queue")
    sites_df = read_table(spark, data_dir, "crawl_sites")
    return links.find_queue_gaps(
        queue_df, sites_df, read_table(spark, data_dir, "fetched_pages")
    )


def trial_batch(
    spark: SparkSession, data_dir: str, first: int = 1, last: int = 5
) -> DataFrame:
    """Select a slice of each site's queue for testing selectors before a full scrape."""
    queue_df = read_table(spark, data_dir, "link_queue").filter(
        col("site_id").isNotNull()
    )
    batch_df = reshape.slice_rows(
        queue_df, "queue_id", first, last, keys=["site_id"], position="link_no"
    )
    return batch_df.select("queue_id", "site_id", "link_no", "url")


def attach_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each queue entry to its stored page and fetch attempt count."""
    queue_df = read_table(spark, data_dir, "link_queue")
    joined_df = pages.left_join_pages(
        queue_df, read_table(spark, data_dir, "fetched_pages")
    )
    return joined_df.select(
        "queue_id", "url", "fetch_id", "fetched_at", "html", "n_attempts"
    )


def robots_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether robots.txt allows each queued URL, along with its host's crawl delay."""
    queue_df = read_table(spark, data_dir, "link_queue")
    permissions_df = robots.with_permissions(
        queue_df, read_table(spark, data_dir, "robots_files")
    )
    return permissions_df.select("queue_id", "host", "allowed", "crawl_delay")


def crawl_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule each host's allowed URLs that have no successful fetch yet, spaced by its crawl delay."""
    queue_df = read_table(spark, data_dir, "link_queue")
    fetches_df = read_table(spark, data_dir, "fetched_pages")
    return robots.build_polite_schedule(
        queue_df, fetches_df, read_table(spark, data_dir, "robots_files")
    )


def crawl_delay_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crawl delay violations per host in past crawls."""
    fetches_df = read_table(spark, data_dir, "fetched_pages")
    return robots.find_crawl_delay_violations(
        fetches_df, read_table(spark, data_dir, "robots_files")
    )


def resolve_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each stored page's outgoing links and resolve them against its URL, to discover unfetched pages."""
    return links.extract_page_links(read_table(spark, data_dir, "fetched_pages"))


def follow_next_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover each site's listing pages by following pagination links instead of using its configured page range."""
    sites_df = read_table(spark, data_dir, "crawl_sites")
    return links.traverse_next_links(
        sites_df, read_table(spark, data_dir, "fetched_pages")
    )


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect chain to its final URL, flagging loops and unfetched targets."""
    return links.resolve_redirect_chains(read_table(spark, data_dir, "fetched_pages"))


def crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored page's minimum click depth from any site's first listing page."""
    return links.compute_click_depths(
        read_table(spark, data_dir, "crawl_sites"),
        read_table(spark, data_dir, "fetched_pages"),
    )


def site_scrape_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's funnel from listing URLs to records, to show where pages drop out."""
    return links.compute_scrape_funnel(
        read_table(spark, data_dir, "crawl_sites"),
        read_table(spark, data_dir, "fetched_pages"),
    )


def selector_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report selector misses per host and day, with an alert when a site redesign breaks the selectors."""
    return monitoring.compute_daily_selector_health(
        read_table(spark, data_dir, "fetched_pages", spread=True)
    )


def page_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revision history of each statement page's text across fetches."""
    return monitoring.build_revision_history(
        read_table(spark, data_dir, "fetched_pages", spread=True)
    )
