"""Jobs that extract paragraphs, records and table rows from stored pages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rostrum.functions.lists import all_same_length
from rostrum.functions.selectors import css, xpath
from rostrum.operators import captures, links, robots, scraping
from rostrum.operators.pages import is_success
from rostrum.operators.scraping import STATEMENT_FIELDS, Fields
from rostrum.resumable import ResumableScrape
from rostrum.sources.tables import read_table
from rostrum.sources.workspace import materialize, get_output_folder, write_tables


def extract_paragraphs(
    spark: SparkSession, data_dir: str, selector: str = "article > p"
) -> DataFrame:
    """Extract the text of every element matching a CSS selector in the ``pages`` table."""
    css_selector = css(selector)
    paragraphs = scraping.explode_matches(
        read_table(spark, data_dir, "pages", spread=True),
        css_selector,
        "text",
        "para_no",
    )
    return paragraphs.select("page_id", "para_no", "url", "text")


def extract_titles_by_path(
    spark: SparkSession, data_dir: str, path: str = STATEMENT_FIELDS["title"].source
) -> DataFrame:
    """Extract the text of every element matching an XPath from each successful fetch."""
    xpath_selector = xpath(path)
    fetches = read_table(spark, data_dir, "fetched_pages", spread=True).filter(
        is_success()
    )
    titles = scraping.explode_matches(
        fetches.select("fetch_id", "url", "html"), xpath_selector, "title", "match_no"
    )
    return titles.select("fetch_id", "match_no", "url", "title").distinct()


def scrape_records(
    spark: SparkSession, data_dir: str, fields: Fields = STATEMENT_FIELDS
) -> DataFrame:
    """Extract records from the page of each queue entry."""
    queue = read_table(spark, data_dir, "link_queue").select("queue_id", "url")
    records = scraping.scrape_entry_records(
        queue, read_table(spark, data_dir, "fetched_pages"), fields
    )
    return records.select("queue_id", "record_no", *fields, "url")


def scrape_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queue entry's record count and status, which gives the failure reason if it has no records."""
    queue = read_table(spark, data_dir, "link_queue")
    outcomes = scraping.scrape_entries(
        queue, read_table(spark, data_dir, "fetched_pages")
    )
    return outcomes.select("queue_id", "url", "status", "n_records")


def rescrape_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the queue entries that produced no records, and write them to ``rescrape`` as a retry queue."""
    queue = read_table(spark, data_dir, "link_queue")
    failed = scraping.find_failed_entries(
        queue, read_table(spark, data_dir, "fetched_pages")
    )
    outputs = write_tables(
        get_output_folder(spark, output_dir, "rescrape_list"), rescrape=failed
    )
    return outputs["rescrape"].select("queue_id", "site_id", "link_no", "url")


def scrape_with_site_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each queue entry's records using site-specific selectors. Writes ``unsupported_selectors``."""
    queue = read_table(spark, data_dir, "link_queue")
    sites = read_table(spark, data_dir, "crawl_sites")
    folder = get_output_folder(spark, output_dir, "scrape_with_site_rules")
    write_tables(folder, unsupported_selectors=scraping.unsupported_selectors(sites))
    records = scraping.scrape_with_site_selectors(
        queue, sites, read_table(spark, data_dir, "fetched_pages")
    )
    return records.select("queue_id", "record_no", *STATEMENT_FIELDS, "url")


def scrape_static_sites(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fields: Fields = STATEMENT_FIELDS,
    link_selector: str = links.STATEMENT_LINKS.source,
) -> DataFrame:
    """Scrape sites end to end: extract links from listing pages, then records from the linked statement pages.

    Writes ``records``, ``rescrape`` (links that produced no records) and each site's robots.txt ``permissions``.
    """
    sites = read_table(spark, data_dir, "crawl_sites")
    fetches = read_table(spark, data_dir, "fetched_pages")
    targets = materialize(
        links.deduplicate_links(
            links.extract_listing_links(sites, fetches, css(link_selector, "href"))
        )
    )
    scraped = materialize(scraping.scrape_entries(targets, fetches, fields))
    robots_files = read_table(spark, data_dir, "robots_files")
    outputs = write_tables(
        get_output_folder(spark, output_dir, "scrape_static_sites"),
        records=scraping.explode_records(scraped, fields).select(
            "site_id", "url", "record_no", *fields
        ),
        rescrape=scraped.filter(col("status") != "ok").select(
            "site_id", "url", "status"
        ),
        permissions=robots.with_permissions(
            sites.select("site_id", "link_base"), robots_files, url="link_base"
        ),
    )
    return outputs["records"]


def resume_scrape(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stopped_at: str = "2025-03-15T00:00:00Z",
) -> DataFrame:
    """Scrape the queue as of ``stopped_at``, resume with all fetches, and report which run completed each URL.

    If ``output_dir`` is from an earlier call, the initial run is skipped and the scrape only resumes.
    """
    fetches = read_table(spark, data_dir, "fetched_pages")
    scrape = ResumableScrape(get_output_folder(spark, output_dir, "resume_scrape"))
    if not scrape.runs():
        initial_fetches = fetches.filter(
            col("fetched_at") < datetime.fromisoformat(stopped_at)
        )
        scrape.start(read_table(spark, data_dir, "link_queue"), initial_fetches)
    scrape.resume(fetches)
    return scrape.progress()


def pagination_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captures that each browser session collected before it finished or failed."""
    collected = captures.filter_collected_captures(
        read_table(spark, data_dir, "table_captures")
    )
    return collected.select("session_id", "page_no", "url", "captured_at", "is_last")


def collect_page_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each captured page's ranks and names as two arrays, and flag whether their lengths match."""
    successful_captures = read_table(
        spark, data_dir, "table_captures", spread=True
    ).filter(~col("failed"))
    return captures.extract_column_lists(successful_captures).select(
        "session_id",
        "page_no",
        col("rank").alias("ranks"),
        col("name").alias("names"),
        all_same_length(captures.RANKING_COLUMNS).alias("aligned"),
    )


def extract_table_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Fields = captures.RANKING_COLUMNS,
) -> DataFrame:
    """The rows of every captured table. Writes the captures whose columns differ in length to ``refused``."""
    result = captures.table_rows(
        read_table(spark, data_dir, "table_captures", spread=True), columns
    )
    write_tables(
        get_output_folder(spark, output_dir, "extract_table_rows"),
        refused=result.refused,
    )
    return result.rows


def scrape_paged_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Fields = captures.RANKING_COLUMNS,
) -> DataFrame:
    """Reassemble the full paginated table for each session.

    Writes ``rows`` and ``set_aside``, which lists the rejected sessions and their invalid pages.
    """
    result = captures.extract_session_rows(
        read_table(spark, data_dir, "table_captures", spread=True), columns
    )
    folder = get_output_folder(spark, output_dir, "scrape_paged_tables")
    return write_tables(folder, rows=result.rows, set_aside=result.refused)["rows"]


def paged_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the ranking each session skipped or duplicated during pagination."""
    return captures.audit_rankings(
        read_table(spark, data_dir, "table_captures", spread=True)
    )
