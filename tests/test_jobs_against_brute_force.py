"""Check that every job that reads HTML exactly matches a brute-force Python implementation on the same tables."""

import re
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import groupby

import pytest

from rostrum.cli import discover_jobs
from rostrum.functions.dates import MONTH_NAMES
from rostrum.schema import CODE_COLUMNS
from tests.brute_force import (
    NAME_XPATH,
    RANK_XPATH,
    DEFAULT_SELECTORS,
    CrawlTables,
    host,
    extract_hrefs,
    resolve_href,
    parse_date,
    records,
    texts,
)
from tests.support import assert_rows

EXPECTED_BY_JOB = {}


def register_expected(columns):
    """Register a function that generates the expected rows for the job of the same name."""

    def register(make_rows):
        EXPECTED_BY_JOB[make_rows.__name__] = columns.split(), make_rows
        return make_rows

    return register


@register_expected("page_id para_no url text")
def extract_paragraphs(crawl):
    for page in crawl.read("pages"):
        for para_no, text in enumerate(texts(page["html"], "article > p"), start=1):
            yield page["page_id"], para_no, page["url"], text


@register_expected("fetch_id match_no url title")
def extract_titles_by_path(crawl):
    for fetch in crawl.successes:
        for match_no, title in enumerate(
            texts(fetch["html"], DEFAULT_SELECTORS[1]), start=1
        ):
            yield fetch["fetch_id"], match_no, fetch["url"], title


@register_expected("site_id page_no link_no href url")
def harvest_links(crawl):
    return [
        (site_id, *link)
        for site_id, site in crawl.sites.items()
        for link in crawl.links(site)
    ]


@register_expected("site_id url gap")
def queue_listing_gaps(crawl):
    listed = {
        (site_id, url)
        for site_id, site in crawl.sites.items()
        for url in crawl.link_targets(site)
    }
    queued = {(entry["site_id"], entry["url"]) for entry in crawl.queue}
    return [
        (*link, "not_queued" if link in listed else "not_listed")
        for link in listed ^ queued
        if None not in link
    ]


@register_expected("site_id url record_no text title date")
def scrape_static_sites(crawl):
    for site_id, site in crawl.sites.items():
        for url in crawl.link_targets(site):
            yield from (
                (site_id, url, *record) for record in records(crawl.pages.get(url))
            )


@register_expected(
    "site_id n_listing_urls n_listing_pages n_links n_link_pages n_scraped n_records"
)
def site_scrape_funnel(crawl):
    for site_id, site in crawl.sites.items():
        listings, links = set(crawl.listing_urls(site).values()), crawl.link_targets(
            site
        )
        record_counts = [
            len(records(crawl.pages[url])) for url in links if url in crawl.pages
        ]
        n_fetched = len(listings & crawl.pages.keys())
        yield site_id, len(listings), n_fetched, len(links), len(record_counts), sum(
            map(bool, record_counts)
        ), sum(record_counts)


@register_expected("queue_id record_no text title date url")
def scrape_records(crawl):
    for entry in crawl.queue:
        yield from (
            (entry["queue_id"], *record, entry["url"])
            for record in records(crawl.pages.get(entry["url"]))
        )


@register_expected("fetch_id record_no text title date url")
def stream_scrape_records(crawl):
    for fetch in crawl.successes:
        yield from (
            (fetch["fetch_id"], *record, fetch["url"])
            for record in records(fetch["html"])
        )


@register_expected("queue_id record_no text title date url")
def scrape_with_site_rules(crawl):
    for entry in crawl.queue:
        site = crawl.sites.get(entry["site_id"], {})
        selectors = [
            site.get(column) or default
            for column, default in zip(
                ("text_css", "title_xpath", "date_css"), DEFAULT_SELECTORS
            )
        ]
        for record in records(crawl.pages.get(entry["url"]), selectors):
            yield entry["queue_id"], *record, entry["url"]


@register_expected("queue_id url status n_records")
def scrape_outcomes(crawl):
    fetched_urls = {fetch["url"] for fetch in crawl.fetches}
    for entry in crawl.queue:
        url, html = entry["url"], crawl.pages.get(entry["url"])
        failures = {
            "no_url": url is None,
            "not_fetched": url not in fetched_urls,
            "fetch_failed": url not in crawl.pages,
            "empty_page": not html,
            "missing_field": not all(
                texts(html, selector) for selector in DEFAULT_SELECTORS
            ),
            "misaligned": not records(html),
        }
        yield entry["queue_id"], url, next(filter(failures.get, failures), "ok"), len(
            records(html)
        )


@register_expected("queue_id site_id link_no url")
def rescrape_list(crawl):
    link_counts = Counter()
    for entry in crawl.queue:
        link_counts[entry["site_id"]] += 1
        if not records(crawl.pages.get(entry["url"])):
            yield entry["queue_id"], entry["site_id"], link_counts[
                entry["site_id"]
            ], entry["url"]


@register_expected("url done_in fetch_id n_records")
def resume_scrape(crawl):
    cutoff = datetime(2025, 3, 15, tzinfo=UTC)
    latest_before_cutoff = {
        fetch["url"]: fetch for fetch in crawl.successes if fetch["fetched_at"] < cutoff
    }
    latest = {fetch["url"]: fetch for fetch in crawl.successes}
    for url in {entry["url"] for entry in crawl.queue} - {None}:
        attempts = (
            (run, fetches[url])
            for run, fetches in ((1, latest_before_cutoff), (2, latest))
            if url in fetches
        )
        completed = (
            (run, fetch["fetch_id"], len(records(fetch["html"])))
            for run, fetch in attempts
            if records(fetch["html"])
        )
        yield url, *next(completed, (None, None, 0))


@register_expected(
    "file_name record_no country url text date title executive type language file "
    "isonumber gwc cowcodes polity_v polity_iv vdem year_of_statement"
)
def extend_release_from_pages(crawl):
    seen_urls = {
        row["url"] for row in crawl.read("statement_rows") if row["version"] == "1.0.0"
    }
    codes_by_country = {row["country"]: row for row in crawl.read("country_codes")}
    for entry in crawl.queue:
        site, url = crawl.sites.get(entry["site_id"]), entry["url"]
        if site and url not in seen_urls:
            seen_urls.add(url)
            codes = [
                codes_by_country.get(site["country"], {}).get(name)
                for name in CODE_COLUMNS
            ]
            for record_no, text, title, raw_date in records(crawl.pages.get(url)):
                parsed_date = parse_date(raw_date, MONTH_NAMES)
                fields = (
                    site["country"],
                    url,
                    text,
                    parsed_date,
                    title,
                    None,
                    None,
                    site["language"],
                    None,
                )
                yield site[
                    "file_name"
                ], record_no, *fields, *codes, parsed_date and parsed_date.year


@register_expected("session_id page_no ranks names aligned")
def collect_page_lists(crawl):
    return [
        (*key, ranks, names, len(ranks) == len(names))
        for *key, ranks, names in crawl.readable_captures()
    ]


@register_expected("session_id page_no item_no rank name")
def extract_table_rows(crawl):
    for *key, ranks, names in crawl.readable_captures():
        if not ranks and not names:
            yield *key, 0, None, None
        elif len(ranks) == len(names):
            yield from (
                (*key, item_no, *cells)
                for item_no, cells in enumerate(zip(ranks, names), start=1)
            )


@register_expected("session_id page_no item_no rank name")
def scrape_paged_tables(crawl):
    for session_id, captures in crawl.sessions.items():
        columns_by_page = {}
        for page_no, capture in captures.items():
            columns = texts(capture["html"], RANK_XPATH), texts(
                capture["html"], NAME_XPATH
            )
            if capture["failed"] or not all(columns):
                break
            columns_by_page[page_no] = columns
            if not capture["has_next"]:
                break
        if all(len(ranks) == len(names) for ranks, names in columns_by_page.values()):
            for page_no, columns in columns_by_page.items():
                yield from (
                    (session_id, page_no, i, *cells)
                    for i, cells in enumerate(zip(*columns), start=1)
                )


@register_expected(
    "session_id n_captures n_cells n_unreadable max_rank n_repeated n_missing"
)
def paged_list_audit(crawl):
    for session_id, captures in crawl.sessions.items():
        pages = [
            texts(capture["html"], RANK_XPATH)
            for capture in captures.values()
            if not capture["failed"]
        ]
        cells = [cell.strip(" \t\n\f\r") for page in pages for cell in page]
        ranks = [
            int(cell)
            for cell in cells
            if re.fullmatch("[0-9]{1,9}", cell) and int(cell)
        ]
        max_rank = max(ranks, default=None)
        n_missing = len(set(range(1, (max_rank or 0) + 1)) - set(ranks))
        yield session_id, len(pages), len(cells), len(cells) - len(
            ranks
        ), max_rank, len(ranks) - len(set(ranks)), n_missing


@register_expected("url target n_links fetched")
def resolve_page_links(crawl):
    fetched_urls = {fetch["url"] for fetch in crawl.fetches}
    for url in crawl.pages:
        for target, n_links in Counter(crawl.targets(url)).items():
            if target.startswith(("http://", "https://")):
                yield url, target, n_links, target in fetched_urls


@register_expected("host day n_pages n_no_text n_no_title n_no_date n_complete alert")
def selector_drift(crawl):
    misses_by_host_day = defaultdict(list)
    was_healthy = {}
    for fetch in crawl.successes:
        if host(fetch["url"]) and texts(fetch["html"], "#content_inner"):
            misses_by_host_day[host(fetch["url"]), fetch["fetched_at"].date()].append(
                [not texts(fetch["html"], s) for s in DEFAULT_SELECTORS]
            )
    for (hostname, day), pages in sorted(misses_by_host_day.items()):
        n_complete = sum(not any(misses) for misses in pages)
        is_healthy = n_complete >= len(pages) / 2
        yield hostname, day, len(pages), *map(
            sum, zip(*pages)
        ), n_complete, was_healthy.get(hostname, False) and not is_healthy
        was_healthy[hostname] = is_healthy


@register_expected(
    "url revision_no first_fetch_id valid_from valid_to n_fetches n_paragraphs"
)
def page_revisions(crawl):
    fetches_by_url = defaultdict(list)
    for fetch in crawl.successes:
        if texts(fetch["html"], DEFAULT_SELECTORS[0]):
            fetches_by_url[fetch["url"]].append(fetch)
    for url, fetches in fetches_by_url.items():
        revisions = [
            (content, list(group))
            for content, group in groupby(
                fetches, lambda fetch: texts(fetch["html"], DEFAULT_SELECTORS[0])
            )
        ]
        start_times = [group[0]["fetched_at"] for _, group in revisions] + [None]
        for i, (content, group) in enumerate(revisions):
            yield url, i + 1, group[0]["fetch_id"], start_times[i], start_times[
                i + 1
            ], len(group), len(content)


@register_expected("site_id step url")
def follow_next_links(crawl):
    for site_id, site in crawl.sites.items():
        url, visited = crawl.start(site), set()
        while url in crawl.pages and url not in visited:
            visited.add(url)
            yield site_id, len(visited), url
            next_hrefs = (
                href
                for href in extract_hrefs(crawl.pages[url], "li.next a")
                if href is not None
            )
            url = resolve_href(site["link_base"], next(next_hrefs, None))


@register_expected("url depth site_id")
def crawl_depth(crawl):
    nearest = {}
    queue = [
        (0, site_id, crawl.start(site)) for site_id, site in sorted(crawl.sites.items())
    ]
    for depth, site_id, url in queue:
        if url in crawl.pages and url not in nearest:
            nearest[url] = depth, site_id
            queue.extend((depth + 1, site_id, target) for target in crawl.targets(url))
    return [(url, *nearest.get(url, (None, None))) for url in crawl.pages]


@pytest.mark.parametrize("name", EXPECTED_BY_JOB)
def test_job_matches_brute_force(spark, data_dir, name):
    columns, make_rows = EXPECTED_BY_JOB[name]
    expected = list(make_rows(CrawlTables(data_dir)))
    result_df = discover_jobs()[name](spark, data_dir)
    assert expected, "an empty result would prove nothing"
    assert result_df.columns == columns
    assert_rows(result_df, expected)


@pytest.mark.parametrize(
    "name", ["scrape_records", "scrape_static_sites", "extend_release_from_pages"]
)
@pytest.mark.usefixtures("nothing_is_small")
def test_job_matches_brute_force_without_broadcasts(spark, awkward_dir, name):
    _, make_rows = EXPECTED_BY_JOB[name]
    assert_rows(
        discover_jobs()[name](spark, awkward_dir), make_rows(CrawlTables(awkward_dir))
    )
