"""Tests for HTML parsing and selector matching. The snippets are synthetic and intentionally malformed."""

from xml.etree.ElementTree import tostring

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rostrum import css, xpath
from rostrum.functions.markup import parse_html

# Maps each snippet to the body expected under the HTML standard's parsing rules.
HTML_REPAIR_CASES = {
    "<p>a<p>b": "<p>a</p><p>b</p>",
    "<P CLASS=lead>a</P>": '<p class="lead">a</p>',
    "<p><b>a<p>b</p>c": "<p><b>a</b></p><p><b>b</b></p><b>c</b>",
    "<p>a<div>b</div></p>": "<p>a</p><div>b</div><p></p>",
    "<ul><li>a<li>b<ul><li>c</ul></ul>": "<ul><li>a</li><li>b<ul><li>c</li></ul></li></ul>",
    "<li><div>a<li>b": "<li><div>a</div></li><li>b</li>",
    "<dl><dt>a<dd>b<dt>c</dl>": "<dl><dt>a</dt><dd>b</dd><dt>c</dt></dl>",
    "<h1>a<h2>b</h1>c": "<h1>a</h1><h2>b</h2>c",
    "<p>1<b>2<i>3</b>4</i>5</p>": "<p>1<b>2<i>3</i></b><i>4</i>5</p>",
    "<b>1<p>2</b>3</p>": "<b>1</b><p><b>2</b>3</p>",
    "<a href=1>x<a href=2>y": '<a href="1">x</a><a href="2">y</a>',
    "<span><div>a</span>b</div>": "<span><div>ab</div></span>",
    "<div/>a": "<div>a</div>",
    "<svg><path/><path/></svg>a": "<svg><path></path><path></path></svg>a",
    "<svg><title/></svg><p>a": "<svg><title></title></svg><p>a</p>",
    "a<script src=x/><p>no</script>b": 'a<script src="x/">&lt;p&gt;no</script>b',
    "a&#" + "9" * 5_000 + ";&#" + "0" * 5_000 + "98;": "a\ufffdb",
    "<select><option>a<option>b</select>": "<select><option>a</option><option>b</option></select>",
    "<table><td>1<td>2<tr><td>3": "<table><tbody><tr><td>1</td><td>2</td></tr><tr><td>3</td></tr></tbody></table>",
    "<table>x<i>y</i><tr><td>1</table>": "x<i>y</i><table><tbody><tr><td>1</td></tr></tbody></table>",
    "<table><td><b>1</div></table>2": "<table><tbody><tr><td><b>1</b></td></tr></tbody></table>2",
    "<td>a</td>": "a",
    "a<!-- <p> -->b<!-->c<?x y?>d<!-- never closed <p>": "abcd",
    "a<script>if (a<b) '</p>'</script>": "a<script>if (a&lt;b) '&lt;/p&gt;'</script>",
    "<title><p>no</title><p>yes": "<p>yes</p>",
    "a<template><p>no</template>": "a<template></template>",
    '<img alt="a > b" alt=c>d': '<img alt="a &gt; b"></img>d',
    "<a href='?a&copy=1&amp;b&#38;c&notes'>": '<a href="?a&amp;copy=1&amp;b&amp;c&amp;notes"></a>',
    "&eacute;&#233;&#xE9; &copy 1 < 2 &bogus;": "ééé © 1 &lt; 2 &amp;bogus;",
    "<pre>\na\r\nb</pre>": "<pre>a\nb</pre>",
    "<p>a</body></html>b": "<p>ab</p>",
    '<p>kept<a href="cut': "<p>kept</p>",
    "": "",
}

PAGE = parse_html(
    '<div id=a class="x y"><p>1</p><div class=x><p>2</p><span><p>3</p></span></div><p class=xy>4</p></div>'
    '<div><a href="">5</a><a>6</a></div>'
)


@pytest.mark.parametrize("html", HTML_REPAIR_CASES, ids=lambda html: html[:40])
def test_html_repair_matches_browsers(html):
    body = parse_html(html).find("html/body")
    assert (
        tostring(body, encoding="unicode", short_empty_elements=False)
        == f"<body>{HTML_REPAIR_CASES[html]}</body>"
    )


def test_preserves_text_in_deeply_nested_or_long_pages():
    assert css("body").values(parse_html("<div><b>x" * 3_000)) == ["x" * 3_000]
    assert (
        css("article > p").values(parse_html("<article>" + "<p><b>x" * 20_000))
        == ["x"] * 20_000
    )


def test_selectors_handle_deep_nesting_and_many_unclosed_formatting_elements():
    nested = "<div>" * 5_000 + "</div>" * 5_000
    assert css("#inner > article > p").values(
        parse_html(f"<div id=inner>{nested}<article><p>x")
    ) == ["x"]
    fonts = "".join(f"<font size={size}>" for size in range(200))
    assert css("a").values(parse_html(f"<p><a href=1>x{fonts}<p>y")) == ["x", "y"]


@pytest.mark.parametrize(
    "script",
    [
        "<!--<script>x</script><p>decoy</p>-->",
        "<!--<script>--><p>decoy",
        "<!-- <p>decoy",
        "<!--><script><p>decoy",
    ],
)
def test_script_end_tag_handling_follows_html_standard(script):
    assert css("p").values(parse_html(f"<script>{script}</script><p>real")) == ["real"]


def test_only_ascii_whitespace_separates_classes():
    assert css(".b").values(
        parse_html("<p class='a\u00a0b'>1<p class='a\tb'>2<p class='a\x1cb'>3")
    ) == ["2"]


_TAGS = "a b p div span li ul table tbody tr td caption col select option button h1 br head body".split()


@given(
    st.lists(
        st.sampled_from(
            [*(f"<{tag}>" for tag in _TAGS), *(f"</{tag}>" for tag in _TAGS), "x"]
        ),
        max_size=40,
    )
)
def test_preserves_text_in_arbitrary_tag_sequences(tokens):
    assert css("html").values(parse_html("".join(tokens))) == ["x" * tokens.count("x")]


@pytest.mark.parametrize(
    "selector, expected",
    [
        (css("p"), ["1", "2", "3", "4"]),
        (css("#a>p"), ["1", "4"]),
        (css(" DIV.x  >  p "), ["1", "2", "4"]),
        (css(".x p"), ["1", "2", "3", "4"]),
        (css("div.x.y#a > * > p"), ["2"]),
        (css(".X"), []),
        (css("a", attribute="href"), ["", None]),
        (xpath('//*[@id="a"]/p[2]'), ["4"]),
        (xpath("//div[@id='a']//p[1]"), ["1", "2", "3"]),
        (xpath("/html/body/div[2]/a"), ["5", "6"]),
        (xpath("/html/body/*[1]/*[2]"), ["23"]),
        (xpath("/body"), []),
    ],
)
def test_selectors_match_each_element_once_in_document_order(selector, expected):
    assert selector.values(PAGE) == expected


@pytest.mark.parametrize(
    "source",
    [
        "",
        "p:first-child",
        "a[href]",
        "a, b",
        "a + b",
        "> p",
        "p >",
        "a >> b",
        "#1",
        "//p",
    ],
)
def test_rejects_unsupported_css(source):
    with pytest.raises(ValueError, match="Unsupported css"):
        css(source)


@pytest.mark.parametrize(
    "source",
    [
        "",
        "p",
        "//p[0]",
        "//p[last()]",
        "//p/text()",
        "//p[@class='x']",
        "//a/..",
        "///a",
    ],
)
def test_rejects_unsupported_xpath(source):
    with pytest.raises(ValueError, match="Unsupported xpath"):
        xpath(source)
