"""Check that links are resolved from each URL's latest page, without shuffling pages that need no deduplication."""

import pytest

from rostrum.operators import bloom, links, pages
from tests.support import (
    assert_rows,
    timestamp_at,
    get_final_plan,
    count_shuffled_bytes,
    table,
)

SITE_URL = "https://a.example/"


def make_fetch_log(spark, n_fetches, path_expr):
    """Build a log of successful fetches of synthetic pages, each with two links and 10,000 characters of text."""
    return spark.range(n_fetches, numPartitions=4).selectExpr(
        "id AS fetch_id",
        f"concat('{SITE_URL}', {path_expr}) AS url",
        "timestamp_seconds(id) AS fetched_at",
        "200 AS status",
        "concat('<a href=/></a><a href=', id + 1, '></a>', repeat('x', 10000)) AS html",
    )


@pytest.mark.parametrize("url", ["id", "if(id % 5 = 0, 0, id)"])
def test_avoids_shuffling_html_even_with_skewed_urls(spark, url):
    assert (
        count_shuffled_bytes(links.extract_page_links(make_fetch_log(spark, 500, url)))
        < 500 * 10_000 / 5
    )


def test_counts_links_without_an_extra_shuffle(spark):
    plan = get_final_plan(links.extract_page_links(make_fetch_log(spark, 10, "id")))
    assert not any(
        "url#" in line and "target#" in line
        for line in plan.splitlines()
        if "Exchange" in line
    )


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 1)
    fetches_df = make_fetch_log(spark, 600, "id % 450")
    assert_rows(
        pages.get_current_pages_low_shuffle(fetches_df),
        pages.get_current_pages(fetches_df).collect(),
    )


def test_extracts_links_from_latest_page_despite_duplicates_and_nulls(spark):
    # These pages are synthetic test data.
    fetch_rows = [
        (
            1,
            f"{SITE_URL}once",
            timestamp_at(),
            200,
            "<a href=twice></a><a href=./twice#x></a><a href=gone></a><a></a>",
        ),
        (2, f"{SITE_URL}twice", timestamp_at(), 200, "<a href=once></a>"),
        (2, f"{SITE_URL}twice", timestamp_at(), 200, "<a href=once></a>"),
        (4, f"{SITE_URL}revised", timestamp_at(), 200, "<a href=old></a>"),
        (3, f"{SITE_URL}revised", timestamp_at(1), 200, "<a href=new></a>"),
        (5, f"{SITE_URL}revised", timestamp_at(2), 500, "<a href=error></a>"),
        (6, f"{SITE_URL}emptied", timestamp_at(), 200, "<a href=old></a>"),
        (7, f"{SITE_URL}emptied", timestamp_at(), 200, None),
        (8, f"{SITE_URL}gone", timestamp_at(), None, "<a href=error></a>"),
        (9, None, timestamp_at(), 200, f"<a href={SITE_URL}old></a>"),
        (10, None, timestamp_at(1), 200, f"<a href={SITE_URL}once></a>"),
        (None, f"{SITE_URL}undated", None, 200, "<a href=''></a>"),
    ]
    columns = "fetch_id", "url", "fetched_at", "status", "html"
    fetches_df = table(
        spark, "fetched_pages", *(dict(zip(columns, row)) for row in fetch_rows)
    )
    expected = [
        (f"{SITE_URL}once", f"{SITE_URL}twice", 2, True),
        (f"{SITE_URL}once", f"{SITE_URL}gone", 1, True),
        (f"{SITE_URL}twice", f"{SITE_URL}once", 1, True),
        (f"{SITE_URL}revised", f"{SITE_URL}new", 1, False),
        (None, f"{SITE_URL}once", 1, True),
        (f"{SITE_URL}undated", f"{SITE_URL}undated", 1, True),
    ]
    assert_rows(links.extract_page_links(fetches_df), expected)
    assert links.extract_page_links(fetches_df.limit(0)).isEmpty()
