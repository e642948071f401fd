"""Brute-force reference implementations over the crawl tables that share no code with the library.

Pages are tokenized by the standard library and repaired by a few rules that suffice for the test data.
"""

import re
from collections import defaultdict
from datetime import date
from functools import cache
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import pyarrow.parquet as pq

DEFAULT_SELECTORS = (
    "#content_inner>article>p",
    '//*[@id="content_inner"]/article/div[1]/div[2]/h1',
    "#content_inner .price_color",
)
RANK_XPATH = '//*[@id="list"]/table/tbody/tr/td[1]'
NAME_XPATH = '//*[@id="list"]/table/tbody/tr/td[2]/div/div/div[2]/div[1]/span/a'


class _TreeParser(HTMLParser):
    ENDED_BY_ITS_LIKE = {"p": "td", "li": "ul ol", "td": "table", "tr": "table"}

    def __init__(self):
        super().__init__()
        self.root = Element("root")
        self.stack = [SubElement(SubElement(self.root, "html"), "body")]

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            self.stack[0].attrib.update(attrs)
            return
        if tag in self.ENDED_BY_ITS_LIKE:
            self.handle_endtag(tag, self.ENDED_BY_ITS_LIKE[tag].split())
        element = SubElement(self.stack[-1], tag, dict(attrs))
        if tag not in ("br", "img", "meta"):
            self.stack.append(element)

    def handle_endtag(self, tag, boundary_tags=()):
        for depth in reversed(range(1, len(self.stack))):
            if self.stack[depth].tag in boundary_tags:
                return
            if self.stack[depth].tag == tag:
                del self.stack[depth:]
                return

    def handle_data(self, data):
        SubElement(self.stack[-1], "text").text = data


@cache
def _parse_tree(html):
    parser = _TreeParser()
    parser.feed(html or "")
    parser.close()
    return parser.root


def elements(html, selector):
    """Return the elements matching an XPath or CSS selector. CSS is matched as a regex on each ancestor path."""
    if selector.startswith("/"):
        return _parse_tree(html).findall("." + selector)
    pattern = ""
    for combinator, compound in re.findall(r"(>?) *([^ >]+)", selector):
        lookaheads = "".join(
            f"(?=[^/]* {re.escape(part)} )"
            for part in re.findall(r"[#.]?[^#.]+", compound)
        )
        pattern += ("" if combinator else "(/[^/]*)*") + f"/{lookaheads}[^/]*"

    def walk(element, path):
        for child in element:
            classes = "".join(f".{name} " for name in child.get("class", "").split())
            child_path = f"{path}/ {child.tag} #{child.get('id')} {classes}"
            if re.fullmatch(pattern, child_path):
                yield child
            yield from walk(child, child_path)

    return list(walk(_parse_tree(html), ""))


def texts(html, selector):
    return ["".join(element.itertext()) for element in elements(html, selector)]


def extract_hrefs(html, selector):
    return [element.get("href") for element in elements(html, selector)]


def records(html, selectors=DEFAULT_SELECTORS):
    """Return ``(record_no, text, title, date)`` for each record on a page."""
    fields = [texts(html, selector) for selector in selectors]
    n_records = max(map(len, fields))
    if any(not field or n_records % len(field) for field in fields):
        return []
    return [
        (i + 1, *(field[i % len(field)] for field in fields)) for i in range(n_records)
    ]


def host(url):
    match = re.match(r"https?://([^/?#]+)", url)
    return match and match[1].lower()


def resolve_href(base, href):
    return (
        href
        if href is None or href.startswith(("http://", "https://"))
        else base + href
    )


def resolve(base, href):
    """Resolve ``href`` against ``base`` per RFC 3986, section 5.2, dropping the fragment."""
    split_url = re.compile(
        r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?"
    ).match
    scheme, authority, path, query = split_url(href).groups("")
    base_scheme, base_authority, base_path, base_query = split_url(base).groups("")
    if not scheme and not authority:
        if not path:
            return base_scheme + base_authority + base_path + (query or base_query)
        if not path.startswith("/"):
            path = (
                base_path[: base_path.rfind("/") + 1] or ("/" if base_authority else "")
            ) + path
        authority = base_authority
    first, *segments = path.split("/")
    resolved_segments = []
    for segment in segments:
        if segment == "..":
            resolved_segments = resolved_segments[:-1]
        elif segment != ".":
            resolved_segments.append(segment)
    if segments and segments[-1] in (".", ".."):
        resolved_segments.append("")
    return (
        (scheme or base_scheme)
        + authority
        + "/".join([first, *resolved_segments])
        + query
    )


def parse_date(raw, month_names):
    text = raw.strip(" \t\n\f\r")
    months = {
        name: number
        for names in month_names
        for number, name in enumerate(names.split(), start=1)
    }
    try:
        if re.fullmatch(r"\d{4}-\d\d-\d\d", text):
            return date.fromisoformat(text)
        if match := re.fullmatch(r"(\d\d?) (\S+) (\d{4})", text):
            return date(int(match[3]), months.get(match[2].lower(), 0), int(match[1]))
    except ValueError:
        return None
    return None


class CrawlTables:
    """In-memory, deduplicated copies of the crawl tables in a data directory."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.sites = {site["site_id"]: site for site in self.read("crawl_sites")}
        self.queue = sorted(
            self.read("link_queue"), key=lambda entry: entry["queue_id"]
        )
        fetches = {fetch["fetch_id"]: fetch for fetch in self.read("fetched_pages")}
        self.fetches = sorted(
            fetches.values(), key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"])
        )
        self.successes = [fetch for fetch in self.fetches if fetch["status"] == 200]
        self.pages = {fetch["url"]: fetch["html"] for fetch in self.successes}
        self.sessions = defaultdict(dict)
        for capture in sorted(
            self.read("table_captures"), key=lambda capture: capture["page_no"]
        ):
            self.sessions[capture["session_id"]][capture["page_no"]] = capture

    def read(self, name):
        return pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()

    def listing_urls(self, site):
        if site["first_page"] is None or site["last_page"] is None:
            return {}
        return {
            n: f"{site['prefix']}{n}{site['suffix']}"
            for n in range(site["first_page"], site["last_page"] + 1)
        }

    def start(self, site):
        return (
            None
            if site["first_page"] is None
            else f"{site['prefix']}{site['first_page']}{site['suffix']}"
        )

    def links(self, site):
        """Return ``(page_no, link_no, href, url)`` for each link on a site's listing pages."""
        return [
            (page_no, link_no, href, resolve_href(site["link_base"], href))
            for page_no, url in self.listing_urls(site).items()
            for link_no, href in enumerate(
                extract_hrefs(self.pages.get(url), "#default .image_container a"),
                start=1,
            )
        ]

    def link_targets(self, site):
        return {url for *_, url in self.links(site)} - {None}

    def targets(self, url):
        """Return the resolved URL of each link on a page."""
        return [
            resolve(url, href.strip(" \t\n\f\r"))
            for href in extract_hrefs(self.pages[url], "a")
            if href is not None
        ]

    def readable_captures(self):
        """Return ``(session_id, page_no, ranks, names)`` for each capture that did not fail."""
        return [
            (
                session_id,
                page_no,
                texts(capture["html"], RANK_XPATH),
                texts(capture["html"], NAME_XPATH),
            )
            for session_id, captures in self.sessions.items()
            for page_no, capture in captures.items()
            if not capture["failed"]
        ]
