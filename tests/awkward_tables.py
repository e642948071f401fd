"""Small input tables that cover edge cases.

All data is synthetic, including the intentionally malformed HTML and JSON.
"""

import json
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from rostrum.sources.tables import SCHEMAS
from tests.support import timestamp_at

SECONDS_PER_DAY = 86_400
SITE_URL = "https://gov.example/news/"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def make_statement_page(
    texts=("one", "two"), titles=("Title",), dates=("2020-01-06",), extra=""
):
    """Build an HTML page in the default statement layout."""
    return (
        '<body id="default"><div id="content_inner"><article><div><div><h1>Newsroom</h1></div><div>'
        + "".join(f"<h1>{title}</h1>" for title in titles)
        + "".join(f'<p class="meta price_color">{date_text}</p>' for date_text in dates)
        + "</div></div>"
        + "".join(f"<p>{text}" for text in texts)
        + f"</article></div>{extra}"
    )


def make_listing_page(*hrefs, next_href=None):
    """Build an HTML page in the default listing layout. A ``None`` in ``hrefs`` produces an anchor with no href."""
    anchors = ("<a name=x>" if href is None else f'<a href="{href}">' for href in hrefs)
    pager = (
        ""
        if next_href is None
        else f'<ul><li class=next><a>soon</a><a href="{next_href}">next</a></ul>'
    )
    return (
        '<body id="default">'
        + "".join(f'<div class="image_container">{a}<img></a></div>' for a in anchors)
        + pager
    )


def make_ranking_page(*rows):
    """Build a captured ranking page from ``(rank, name)`` rows. A ``None`` name produces a cell with no link."""
    cell = "<td><div><div><div></div><div><div><span>{}</span></div></div></div></div>"
    body = "".join(
        f"<tr><td>{rank}" + cell.format("" if name is None else f"<a>{name}</a>")
        for rank, name in rows
    )
    return f'<table><tbody><tr><td>decoy</table><div id="list"><table><tbody>{body}</tbody></table></div>'


def _make_rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


def _statement_rows():
    earlier = date(2001, 2, 5)
    later = date(2004, 12, 31)
    rows = _make_rows(
        "version file_name country url text date executive type language title",
        (
            "1.0.0",
            "velmora",
            "Velmora",
            "u1",
            "Treaty, TREATY! energy prices",
            earlier,
            " Ann ",
            "Speech",
            "English",
            None,
        ),
        (
            "1.0.0",
            "velmora",
            "Velmora",
            "u1",
            None,
            earlier,
            "ann",
            "speech ",
            "ENGLISH",
            "First",
        ),
        (
            "1.0.0",
            "velmora",
            "Velmora",
            "u1",
            " \t",
            later,
            None,
            None,
            "English",
            "Second",
        ),
        (
            "1.0.0",
            "velmora",
            "velmora",
            "u2",
            "New Montclave, Montclaves; St. Ives (N)",
            earlier,
            "Bo",
            "",
            "English",
        ),
        (
            "1.0.0",
            "velmora",
            "Velmora",
            "u3",
            "a b c d e f treaty g h i j k l 😀 Teshkara",
            later,
            "Bo",
            "Letter",
            None,
        ),
        (
            "1.0.0",
            "velmora",
            "Velmora",
            "u4",
            "energy Teshkará *** XT",
            date(2005, 1, 1),
            "Ann",
            "Speech",
            "English",
        ),
        (
            "1.0.0",
            "velmora",
            None,
            None,
            "energy Teshkara",
            date(1900, 1, 1),
            None,
            "Speech",
            "English",
        ),
        (
            "1.0.0",
            "velmora",
            None,
            None,
            "energy Teshkara",
            None,
            None,
            "Speech",
            "English",
        ),
        ("1.0.0", "velmora", "Velmora", "", "", None, "  ", "unknown", "English"),
        (
            "1.0.0",
            "teshkara",
            "Teshkara",
            "u1",
            "मिगा गाबोका Velmora StX Ives (N)",
            earlier,
            "Cy",
            "Decree",
            "Hindi",
        ),
        (
            "1.0.0",
            "teshkara",
            "Teshkara",
            "u5",
            "ΟΔΟΣ.Α İki border",
            later,
            "Di",
            "Decree",
            "English",
        ),
        (
            "1.0.0",
            "montclave",
            "Montclave",
            f"{SITE_URL}known",
            None,
            None,
            None,
            None,
            "French",
        ),
        (
            "1.0.0",
            "a/b c=d",
            "Elsewhere",
            "u6",
            "flood harvest Velmora",
            date(2099, 1, 1),
            "Ed",
            "Speech",
            "Spanish",
        ),
        (
            "1.0.0",
            "st_ives",
            "St. Ives (N)",
            "u7",
            "hola",
            later,
            "Flo",
            "Speech",
            "Spanish",
        ),
        (
            "0.10",
            "velmora",
            "Velmora",
            "u1",
            None,
            earlier,
            "ann",
            "speech ",
            "ENGLISH",
            "First",
        ),
        (
            "0.10",
            "velmora",
            "Velmora",
            "u1",
            "Treaty, TREATY! energy prices",
            earlier,
            " Ann ",
            "Speech",
            "English",
            None,
        ),
        (
            "0.10",
            "velmora",
            "Velmora",
            "u1",
            " \t",
            later,
            None,
            None,
            "English",
            "Second",
        ),
        ("0.10", "velmora", "Velmora", "", None, None, "  ", "unknown", "English"),
        (
            "0.10",
            "teshkara",
            "Teshkara",
            "u5",
            "ΟΔΟΣ.Α İki border",
            later,
            None,
            "Decree",
            "English",
            "Di",
        ),
        (
            "0.10",
            "teshkara",
            "Teshkara",
            f"{SITE_URL}a",
            "gone",
            later,
            "Di",
            "Decree",
            "English",
        ),
        (
            "0.10",
            "montclave",
            "Montclave",
            f"{SITE_URL}known",
            None,
            None,
            None,
            None,
            "French",
        ),
        (
            "0.1",
            "velmora",
            "Velmora",
            "u1",
            "oldest",
            earlier,
            "Ann",
            "Speech",
            "English",
        ),
        (
            "1.0.0",
            "a/b c=d",
            "Elsewhere",
            "u8",
            "Hola hola flood",
            later,
            "Ed",
            "Speech",
            "SPANISH",
        ),
        (
            "1.0.0",
            "velmora",
            "Velmora",
            "u9",
            "harvest",
            later,
            "BO",
            "Letter",
            "English",
        ),
    )
    # Use widely spaced IDs, some negative, so that each statement spans multiple blocks.
    for index, row in enumerate(rows):
        row.update(row_id=(index - 2) * 50_000, year_of_statement=2001)
        row.update(isonumber=901, gwc="UPV" if row["url"] else None)
    return rows


def _fetched_pages():
    valid_html = make_statement_page()
    custom_html = "<div></div><div id=story><h2>Own</h2><p class=x>a<p class=x>b</div><time>1 mai 1999</time>"
    hrefs = ["../a#top", " ./b\n", "//other.example/p", "?q=1&amp;copy=2", ""]
    hrefs += ["mailto:x@y", "/news/./x/../a", "http://["]
    rows = _make_rows(
        "url fetched_at status html redirect_to",
        (
            f"{SITE_URL}page-1",
            timestamp_at(0),
            200,
            make_listing_page(
                "a", None, f"{SITE_URL}b", "a", "bad", next_href="page-2"
            ),
        ),
        (
            f"{SITE_URL}page-2",
            timestamp_at(0),
            200,
            make_listing_page("nowhere", "odd", next_href="https://other.example/p"),
        ),
        (
            "https://other.example/p",
            timestamp_at(1),
            200,
            make_listing_page(next_href="https://other.example/q"),
        ),
        (
            "https://other.example/q",
            timestamp_at(6),
            200,
            make_listing_page(next_href="page-9"),
        ),
        (
            f"{SITE_URL}page-9",
            timestamp_at(2.5),
            200,
            make_listing_page("known", next_href="page-2"),
        ),
        (f"{SITE_URL}page-3", timestamp_at(5), 200, None),
        (f"{SITE_URL}a", timestamp_at(10), 200, valid_html),
        (
            f"{SITE_URL}a",
            timestamp_at(10),
            200,
            make_statement_page(
                ["x &amp; <b>y", "", "z"], dates=["\n 6 JANVIER 2020\t"]
            ),
        ),
        (
            f"{SITE_URL}a",
            timestamp_at(SECONDS_PER_DAY),
            200,
            make_statement_page(titles=["Retitled"]),
        ),
        (
            f"{SITE_URL}a",
            timestamp_at(7 * SECONDS_PER_DAY),
            200,
            make_statement_page(
                extra="".join(f'<a href="{href}">x</a>' for href in hrefs)
            ),
        ),
        (f"{SITE_URL}a", timestamp_at(8 * SECONDS_PER_DAY), 503, "busy"),
        (
            f"{SITE_URL}b",
            timestamp_at(SECONDS_PER_DAY + 60),
            200,
            make_statement_page(dates=[]),
        ),
        (
            f"{SITE_URL}b",
            timestamp_at(6 * SECONDS_PER_DAY),
            200,
            make_statement_page(
                ["only"], ["T1", "T2"], ["30 February 2020", "1 März 2001"]
            ),
        ),
        (
            f"{SITE_URL}bad",
            timestamp_at(9 * SECONDS_PER_DAY),
            200,
            make_statement_page(["1", "2", "3"], ["T1", "T2"]),
        ),
        (
            f"{SITE_URL}odd",
            timestamp_at(10 * SECONDS_PER_DAY),
            200,
            make_statement_page(titles=[]),
        ),
        (f"{SITE_URL}empty", timestamp_at(20), 200, ""),
        (f"{SITE_URL}known", timestamp_at(30), 200, valid_html),
        (f"{SITE_URL}down", timestamp_at(30.000001), 429),
        (f"{SITE_URL}down", timestamp_at(40), None),
        (f"{SITE_URL}own", timestamp_at(50), 200, custom_html),
        ("ftp://files.example/x", timestamp_at(3_599), 200, valid_html),
        ("r1", timestamp_at(1), 301, None, "r2"),
        ("r2", timestamp_at(1), 308, None, f"{SITE_URL}down"),
        ("r3", timestamp_at(1), 302, None, "never-fetched"),
        ("r4", timestamp_at(1), 301, None, "r5"),
        ("r5", timestamp_at(1), 307, None, "r6"),
        ("r6", timestamp_at(1), 303, None, "r5"),
        ("r7", timestamp_at(1), 301, None, "r7"),
        ("r8", timestamp_at(1), 301, None, None),
        ("r9", timestamp_at(1), 301, None, "r1"),
        ("r9", timestamp_at(2), 304, None, "r1"),
    )
    rows = [{**row, "fetch_id": index} for index, row in enumerate(rows)]
    return rows[::-1] + rows[6:10]


def _link_queue():
    rows = _make_rows(
        "site_id url queued_at",
        (99, f"{SITE_URL}a", timestamp_at(10)),
        (1, f"{SITE_URL}a", timestamp_at(11)),
        (2, f"{SITE_URL}a", timestamp_at(6 * SECONDS_PER_DAY)),
        (1, None, timestamp_at(0)),
        (1, "", timestamp_at(0)),
        (1, f"{SITE_URL}b", timestamp_at(59.999999)),
        (1, f"{SITE_URL}b", timestamp_at(60)),
        *(
            (1, f"{SITE_URL}{name}", timestamp_at(0))
            for name in ("bad", "odd", "empty", "down", "known", "own", "nowhere")
        ),
        (3, f"{SITE_URL}own", timestamp_at(0)),
        (4, f"{SITE_URL}a", timestamp_at(0)),
        (None, f"{SITE_URL}a", timestamp_at(0)),
        (None, f" {SITE_URL}a", timestamp_at(0)),
        (None, "https:///no-host", timestamp_at(0)),
        *(
            (None, f"https://GOV.example{path}", timestamp_at(0))
            for path in (
                "",
                *"?x /private/x /private/open/x /a.pdf /a.pdf#p /a.pdf?v /aXpdf /tie /$x".split(),
            )
        ),
        (None, "http://other.example/private/x", timestamp_at(0)),
        (None, "http://unlisted.example:8080/", timestamp_at(0)),
    )
    return [{**row, "queue_id": index * 40_000} for index, row in enumerate(rows)]


def _release_listings():
    assets = [{"name": "full.parquet"}, {"size": 1}]
    wrong_case_assets = [{"name": "Velmora.parquet"}] * 2
    first = {
        "id": 1,
        "name": "1.0.0",
        "tag_name": "v1",
        "draft": True,
        "assets": assets,
    }
    second = {
        "id": 2,
        "name": None,
        "body": 'say "hi" →',
        "assets": wrong_case_assets,
        "extra": {"id": 9},
    }
    mixed_releases = [None, 7, {**first, "draft": False}, {**first, "name": "0.1"}, {}]
    repo = "velmora-archive/statement-corpus"
    rows = _make_rows(
        "repo fetched_at releases_json latest_json",
        (repo, timestamp_at(0), json.dumps([first, second]), '{"tag_name": ""}'),
        (repo, timestamp_at(1), json.dumps(mixed_releases), '{"tag_name": "v1"}'),
        (repo, timestamp_at(2), json.dumps([first])[:-1], '{"tag_name": "v1"}'),
        (repo, timestamp_at(3), '{"message": "slow down"}', None),
        (repo, timestamp_at(4), json.dumps([second]) + " trailing", None),
        ("no-slash", timestamp_at(0), json.dumps([first]), '{"tag_name": "v1", "cut'),
        (
            "a/b/c",
            timestamp_at(0),
            json.dumps([{"id": 3, "tag_name": "5"}]),
            '{"tag_name": 5}',
        ),
        ("emptied/repo", timestamp_at(0), json.dumps([first]), '[{"tag_name": "v1"}]'),
        ("emptied/repo", timestamp_at(0), " [] ", '{"tag_name": "v1"}'),
        ("never/read", timestamp_at(0), None, None),
        ("never/read", timestamp_at(1), "null", None),
    )
    rows = [{**row, "listing_id": index} for index, row in enumerate(rows)]
    return rows + rows[:2]


def _table_captures():
    valid_html = make_ranking_page((" 1\n", "Ann &amp; Bo"), (2, ""))
    ragged_html = make_ranking_page((3, "Cy"), (4, None))
    rows = _make_rows(
        "session_id page_no html has_next failed",
        (1, 1, valid_html, True, False),
        (
            1,
            2,
            make_ranking_page(
                (2, "Bo"),
                ("0", "Di"),
                ("=", "Ed"),
                ("007", "Flo"),
                ("1234567890", "Gus"),
            ),
            None,
            False,
        ),
        (1, 3, ragged_html, True, False),
        (2, 1, valid_html, True, False),
        (2, 3, ragged_html, False, False),
        (3, 1, valid_html, True, True),
        (4, 1, valid_html, True, False),
        (4, 2, None, True, False),
        (4, 3, valid_html, True, False),
        (5, 2, make_ranking_page(), True, False),
        (6, -1, valid_html, True, False),
        (6, 0, valid_html, False, False),
        (6, 1, valid_html, True, False),
        (6, 2, valid_html, True, True),
        (7, 1, valid_html, True, False),
        (7, 2, make_ranking_page((3, None)), True, False),
    )
    rows = [
        {**row, "url": "https://rank.example", "captured_at": timestamp_at(-index)}
        for index, row in enumerate(rows)
    ]
    return rows[::-1] + rows[:2]


def _scrape_deliveries():
    dates = [
        "2020-02-29",
        "2021-02-29",
        "3 août 1999",
        "3 aout 1999",
        "3  May 1999",
        "2020-1-6",
        None,
        "01 MAYO 2000",
    ]
    rows = _make_rows(
        "scraped_at file_name country url texts titles dates error",
        (
            timestamp_at(5),
            "velmora",
            "Velmora",
            "u1",
            ["a", "b", "c", "d"],
            ["T"],
            ["2020-01-06", "x"],
        ),
        (
            timestamp_at(5),
            "velmora",
            "Velmora",
            "u1",
            ["shorter"],
            [None],
            ["6 janvier 2020 - x"],
        ),
        (timestamp_at(1), "velmora", "Velmora", "u1", ["older"], ["T"], ["2020-01-06"]),
        (
            timestamp_at(9),
            "velmora",
            "Velmora",
            "u1",
            ["a"],
            ["T"],
            ["2020-01-06"],
            "timeout",
        ),
        (
            timestamp_at(9),
            "velmora",
            "velmora",
            "u1",
            ["a", "b", "c"],
            ["T1", "T2"],
            ["2020-01-06"],
        ),
        (timestamp_at(0), "teshkara", "Teshkara", "new", ["a", None], ["T"], dates),
        (timestamp_at(0), "teshkara", None, "", ["a"], ["T"], [""]),
        (timestamp_at(0), "teshkara", None, None, ["a"], ["T"], [""]),
        (timestamp_at(0), "unlisted", "Nowhere", "u1", ["a"], ["T"], [""]),
        (timestamp_at(0), None, "Nowhere", "u1", ["a"], ["T"], [""]),
        (timestamp_at(0), "teshkara", "Teshkara", "u5", [], ["T"], [""]),
        (timestamp_at(0), "teshkara", "Teshkara", "u5", ["a"], None, [""]),
        (timestamp_at(0), "teshkara", "Teshkara", "u5", ["a"], ["T"], [""], ""),
    )
    rows = [
        {**row, "delivery_id": index, "language": "English"}
        for index, row in enumerate(rows)
    ]
    return rows + rows[:5]


def _load_requests():
    rows = _make_rows(
        "countries languages full_release version caller",
        (["XV", "velmora", None], None, None, None, "ann"),
        (["xt"], ["HINDI", "French"], False, "0.10", "ann"),
        (["Montclave"], ["Hindi"], False, None, None),
        (["Montclave"], ["Hindi"], True, "0.1", "bo"),
        ([None], [], None, None, "bo"),
        (["Mars", " velmora", "", "MARS", "xv"], ["Klingon"], None, None, "bo"),
        (["xv"], ["Klingon", "English"], True, None, "bo"),
        (None, ["english", "spanish"], None, "9", None),
        (["Brevany", "English"], None, None, "", None),
        (["Montclave"], None, None, "0.1", None),
        (["Twin"], ["Spanish"], None, None, "cy"),
        (None, ["English"], None, None, "cy"),
    )
    rows = [
        {**row, "request_id": index, "requested_at": timestamp_at(index * 20_000)}
        for index, row in enumerate(rows)
    ]
    return rows + rows[:6]


MALFORMED_ARTICLE = '<script>"<article><p>no"</script><article><P><b>one<br><p>t<!-- <p> -->wo &eacute;&#x41;<p><p>cut'

ROBOTS_TXT = (
    "Disallow: /before-any-group\r\nUser-agent: other\r\nDisallow: /\r\nCrawl-delay: 99\r\n\r\n"
    "user-agent:* # everyone\r\nSitemap: x\r\nUser-agent: friend\r\nDISALLOW: /private/ \r\nAllow: /private/open\r\n"
    "Disallow:\r\nDisallow: /*.pdf$\r\nDisallow: /tie\r\nAllow: /tie\r\nCrawl-delay: 2.5\r\nCrawl-delay: 1e3\r\n"
    "User-agent: *\rDisallow: /$\nDisallow: /$x\nDisallow: /news/*o*n"
)


def build_tables():
    """Return the rows of every table, keyed by table name."""
    return {
        "statement_rows": _statement_rows(),
        "fetched_pages": _fetched_pages(),
        "link_queue": _link_queue(),
        "release_listings": _release_listings(),
        "table_captures": _table_captures(),
        "scrape_deliveries": _scrape_deliveries(),
        "load_requests": _load_requests(),
        "country_catalog": _make_rows(
            "file_name language abbr name_in_dataset",
            ("velmora", "English", "UPV", "Velmora"),
            ("velmora", "English", "UPV", "Velmora"),
            ("teshkara", "English", "TSK", "Teshkara"),
            ("teshkara", "Hindi", "TSK", "Teshkara"),
            ("montclave", "French", "MCV", "Montclave"),
            ("unreleased", "German", "HLM", "New Montclave"),
            ("st_ives", "Spanish", "NTV", "St. Ives (N)"),
            ("st_ives", "German", "ZRV", "Twin"),
        ),
        "country_aliases": _make_rows(
            "file_name aliases",
            ("velmora", ["XV", None, "UPV", "XV"]),
            ("teshkara", ["XT"]),
            ("montclave", []),
            ("unreleased", ["Great Ardwyn", "São Virel", "***", "😀😀"]),
            ("brevany", ["Brevany"]),
        ),
        "country_codes": _make_rows(
            "country isonumber gwc vdem",
            ("Velmora", 901, "UPV", 411),
            ("Teshkara",),
            ("Unused", 1),
        ),
        "crawl_sites": _make_rows(
            "site_id file_name country prefix suffix first_page last_page link_base text_css title_xpath date_css",
            (1, "velmora", "Velmora", f"{SITE_URL}page-", "", 1, 4, SITE_URL),
            (
                2,
                "teshkara",
                None,
                f"{SITE_URL}page-",
                "",
                2,
                2,
                "https://elsewhere.example/",
            ),
            (
                3,
                "montclave",
                None,
                f"{SITE_URL}page-",
                "",
                3,
                1,
                SITE_URL,
                "#story > p.x",
                "/html/body/div[2]/h2",
                "time",
            ),
            (
                4,
                "montclave",
                None,
                f"{SITE_URL}page-",
                "",
                None,
                2,
                SITE_URL,
                "p:first-child",
            ),
            (5, "montclave", None, "https://gone.example/", ".html", -1, None, ""),
            (6, "velmora", "Velmora", f"{SITE_URL}page-", "", 1, 1, SITE_URL),
        ),
        "robots_files": _make_rows(
            "host fetched_at robots_txt",
            ("gov.example", timestamp_at(), ROBOTS_TXT),
            ("other.example", timestamp_at(), None),
        ),
        "pages": _make_rows(
            "page_id url html",
            (1, "a", MALFORMED_ARTICLE),
            (
                2,
                None,
                "<article><div><p>nested</p></div><p>same</p><p>same</p></article>",
            ),
            (3, "c", None),
        ),
    }


def write(folder, tables=None):
    """Write ``tables`` (by default the edge-case tables) to ``folder`` in the Parquet layout the jobs expect."""
    for name, rows in (tables or build_tables()).items():
        fields = (
            column.replace("`", "").split() for column in SCHEMAS[name].split(", ")
        )
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
