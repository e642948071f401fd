"""URL parsing and link resolution. Malformed input never raises an exception."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    when,
)

_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*:"
_ORIGIN = rf"^(?:{_SCHEME})?+(?://[^/?#]*)?+"


def is_web_url(url: Column) -> Column:
    """Check whether the URL starts with ``http://`` or ``https://``."""
    return url.startswith("http://") | url.startswith("https://")


def host_of(url: Column | str) -> Column:
    """Return the lowercase host of an HTTP(S) URL, including any port, or null for other input."""
    return lower(get(regexp_extract_all(url, lit(r"^https?://([^/?#]+)"), 1), 0))


def request_target(url: Column | str) -> Column:
    """Return the raw path and query of an HTTP(S) URL, always starting with ``/``."""
    return concat(lit("/"), regexp_extract(url, r"^https?://[^/?#]*/?([^#]*)", 1))


def prefix_link(base_url: Column, href: Column) -> Column:
    """Prepend a site's base URL to a link unless it is already an HTTP(S) URL. Null links stay null."""
    return when(is_web_url(href), href).otherwise(concat(base_url, href))


def resolve_link(page_url: Column, href: Column) -> Column:
    """Resolve a link against its page URL and drop the fragment (RFC 3986, 5.2.2 and 5.2.3).

    The result may still contain dot segments; see :func:`remove_dot_segments`.
    """
    link = substring_index(href, "#", 1)
    base_url = substring_index(page_url, "#", 1)
    without_query = substring_index(base_url, "?", 1)
    with_path = regexp_replace(without_query, rf"^(?:{_SCHEME})?//[^/]*\z", "$0/")
    prefix = (
        when(link == "", base_url)
        .when(link.startswith("?"), without_query)
        .when(link.startswith("//"), regexp_extract(base_url, f"^{_SCHEME}", 0))
        .when(link.startswith("/"), regexp_extract(base_url, _ORIGIN, 0))
        .when(link.rlike(f"^{_SCHEME}"), "")
        .otherwise(regexp_extract(with_path, "(?s)^.*/", 0))
    )
    return concat(prefix, link)


def remove_dot_segments(url: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments in a URL's absolute path (RFC 3986, 5.2.4)."""

    def apply_segment(path: Column, segment: Column) -> Column:
        return (
            when(segment == "/..", regexp_replace(path, r"/[^/]*\z", ""))
            .when(segment == "/.", path)
            .otherwise(concat(path, segment))
        )

    origin, path, suffix = (
        regexp_extract(url, f"(?s)({_ORIGIN})([^?#]*)(.*)", group)
        for group in (1, 2, 3)
    )
    # A trailing dot segment refers to a directory, so the result must keep a trailing slash.
    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "(?=/)")
    normalized_url = concat(origin, aggregate(segments, lit(""), apply_segment), suffix)
    return when(url.contains("/."), normalized_url).otherwise(url)
