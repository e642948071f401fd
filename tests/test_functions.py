"""Tests for the date, text and URL column expressions."""

from datetime import date
from itertools import product

from pyspark.sql.functions import col

from rostrum.functions.dates import parse_date
from rostrum.functions.extraction import could_match
from rostrum.functions.markup import parse_html
from rostrum.functions.selectors import css
from rostrum.functions.text import fingerprint, may_contain_word, terms, words
from rostrum.functions.urls import host_of, request_target
from rostrum.operators.links import resolve_link_targets
from tests.brute_force import resolve
from tests.support import assert_rows


def check(spark, expression, cases):
    df = spark.createDataFrame([(value,) for value in cases], "value string")
    assert_rows(df.select("value", expression("value")), cases.items())


def test_parse_date_supports_four_languages_and_returns_null_for_invalid_input(spark):
    valid_dates = {
        "2020-02-29": date(2020, 2, 29),
        "\n 6 JANVIER 2020\t": date(2020, 1, 6),
        "2 AOÛT 2020": date(2020, 8, 2),
        "01 Diciembre 1999": date(1999, 12, 1),
        "31 März 1900": date(1900, 3, 31),
        "7 September 2099": date(2099, 9, 7),
    }
    invalid_dates = [None, "", "2020-1-6", "2020", "2020-01-06T00"]
    invalid_dates += ["2021-02-29", "0000-01-01", "31 April 2020", "0 May 2020"]
    invalid_dates += [
        "2 aout 2020",
        "2  May 2020",
        "2 Jan 2020",
        "002 May 2020",
        " 2020-01-06",
        "２０２０-01-06",
    ]
    check(spark, parse_date, valid_dates | dict.fromkeys(invalid_dates))


def test_words_are_runs_of_letters_marks_and_digits(spark):
    cases = {
        "It's COVID-19, a_b!": ["it", "s", "covid", "19", "a", "b"],
        "Café मिगा ½": ["café", "मिगा"],
        "ΟΔΟΣ.Α": ["οδος", "α"],
        " ... ": [],
        None: None,
    }
    check(spark, words, cases)
    check(
        spark,
        lambda text: may_contain_word(text, "οδος"),
        {"ΟΔΟΣ.Α": True, "other": False},
    )


def test_terms_splits_unspaced_scripts_into_bigrams(spark):
    check(
        spark,
        terms,
        {"G7 首脳会議です": ["g7", "首脳", "脳会", "会議", "議で", "です"]},
    )


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    pairs = spark.createDataFrame(
        [("ab", ""), ("a", "b"), ("ab", None), (None, "ab")], "x string, y string"
    )
    assert pairs.select(fingerprint("x", "y")).distinct().count() == 4


def test_extracts_hosts_and_request_targets(spark):
    hosts = {"https://A.example:81/x": "a.example:81", "http://a?q": "a"}
    hosts |= dict.fromkeys(["http:///x", " http://a", None])
    check(spark, host_of, hosts)
    check(
        spark,
        request_target,
        {"http://a": "/", "http://a?q#f": "/?q", "http://a//B?c=/#d": "//B?c=/"},
    )


def test_link_resolution_matches_rfc_3986_examples(spark):
    examples = {
        "g:h": "g:h",
        "./g": "http://a/b/c/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q",
        "": "http://a/b/c/d;p?q",
        "..": "http://a/b/",
        "../../../g": "http://a/g",
        "/./g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "http:g": "http:g",
    }
    rows = [("http://a/b/c/d;p?q", href, href) for href in examples]
    links = spark.createDataFrame(rows, "url string, href string, id string")
    assert_rows(resolve_link_targets(links).select("id", "target"), examples.items())


def test_link_resolution_matches_reference_implementation(spark):
    base_urls = [
        "http://a",
        "http://a?q/r",
        "https://a/b//c/?q#f",
        "http://a/b/../c/./d",
    ]
    hrefs = {
        "".join(parts)
        for parts in product(
            ["", ".", "..", "/", "//", "g", "?y/..", "#s", "HTTP://x/"], repeat=4
        )
    }
    pairs = list(product(base_urls, hrefs))
    links = spark.createDataFrame(
        [(url, href, href) for url, href in pairs], "url string, href string, id string"
    )
    resolved_df = (
        resolve_link_targets(links)
        .filter(col("target").contains("://"))
        .select("url", "id", "target")
    )
    assert_rows(resolved_df, [(url, href, resolve(url, href)) for url, href in pairs])


def test_selector_prefilter_excludes_only_non_matching_pages(spark):
    selector = css("#main_part .lead")
    matching = [
        "<div id=main_part><p class='x lead'>",
        '<div ID = "main&#95;part"><p class=lead>',
        "<div id=main&lowbar;part><p class=lead>",
        "<div id=main_part><p class='x &#108;ead'>",
    ]
    assert all(selector.values(parse_html(html)) for html in matching)
    non_matching = {
        "<div id=main_part><p class=other>a &amp; b": False,
        "": False,
        None: None,
    }
    check(
        spark,
        lambda html: could_match(html, selector),
        dict.fromkeys(matching, True) | non_matching,
    )
