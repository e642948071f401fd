"""Parse malformed HTML into an element tree with browser-style error recovery.

Spark's built-in ``xpath`` functions require well-formed XML, which stored pages rarely are. This parser implements
the HTML standard's recovery rules that affect selector matching: implied and omitted tags, unclosed or misnested
formatting elements, and misplaced table content. Frames, quirks mode and SVG namespaces are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Container
from html import unescape
from html.entities import html5
from itertools import pairwise
from xml.etree.ElementTree import Element, SubElement


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
VOID = _tag_set("area base br col embed hr img input link meta param source track wbr")
METADATA = _tag_set("base link meta noframes noscript script style template title")
FORMATTING = _tag_set("a b big code em font i nobr s small strike strong tt u")
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
BLOCKS = HEADINGS | _tag_set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr li listing main menu nav ol p pre search section summary table ul xmp"
)
TABLE_SECTIONS = _tag_set("tbody tfoot thead")
TABLE_FRAME = TABLE_SECTIONS | _tag_set("table tr")
TABLE_PARTS = TABLE_SECTIONS | _tag_set("caption col colgroup td th tr")
TABLE_PARENTS = {"td": "tr", "th": "tr", "tr": "tbody", "col": "colgroup"}
CELLS = _tag_set("applet caption marquee object td template th")
SCOPE = CELLS | _tag_set("body table")
STRUCTURAL = BLOCKS | TABLE_PARTS | SCOPE | _tag_set("button select")

# IMPLIED_ENDS maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_ITEM_SCOPE = STRUCTURAL - _tag_set("address div p")
IMPLIED_ENDS = {
    "li": (_tag_set("li"), _ITEM_SCOPE),
    "dd": (_tag_set("dd dt"), _ITEM_SCOPE),
    "dt": (_tag_set("dd dt"), _ITEM_SCOPE),
    "option": (_tag_set("option"), STRUCTURAL),
    "optgroup": (_tag_set("optgroup"), STRUCTURAL),
    "button": (_tag_set("button"), SCOPE),
}
END_SCOPES = {
    **dict.fromkeys(STRUCTURAL, SCOPE),
    **dict.fromkeys(TABLE_PARTS | {"table"}, _tag_set("table")),
    "p": SCOPE | {"button"},
    "li": SCOPE | {"ol", "ul"},
}

_INSIDE_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\Z))|(?:[!?]|/(?=.))[^>]*>?"
_MARKUP = re.compile(
    rf"<(/[a-z]++>|/?[a-z][^\s/>]*+{_INSIDE_TAG}>?|{_COMMENT})", _FLAGS
)
_TAG = re.compile(rf"(/?)([a-z][^\s/>]*+)({_INSIDE_TAG})>", _FLAGS)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", _FLAGS
)
_ENTITY = re.compile(r"&(#\w+;?|[a-z0-9]+[;=]?)", _FLAGS)
_LONG_NUMBER = re.compile(r"&#(?=\d{8})0*(\d{1,8})\d*", _FLAGS)

# Within an HTML comment in a script, a nested <script> consumes the next </script> (double-escaped state).
_SCRIPT_END = r"</script[\s/>]"
_NESTED_SCRIPT = rf"<script[\s/>].*?(?:{_SCRIPT_END}|(?=-->)|\Z)"
_SCRIPT_COMMENT = rf"<!(?=--)(?:[^<-]++|{_NESTED_SCRIPT}|(?!-->|{_SCRIPT_END}).)*+"

# Content patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT = {
    name: re.compile(rf"(?:[^<]++|<(?!/{name}[\s/>]))*+", _FLAGS)
    for name in ("style", "title", "textarea", "xmp", "iframe", "noembed", "noframes")
} | {
    "script": re.compile(rf"(?:[^<]++|{_SCRIPT_COMMENT}|(?!{_SCRIPT_END})<)*+", _FLAGS)
}

_NOT_SIMPLY_CLOSED = FORMATTING | CELLS | _tag_set("head body")
_NOT_SIMPLY_FILLED = TABLE_FRAME | _tag_set("head pre")


def _decode_char_refs(text: str) -> str:
    """Decode character references, truncating decimal ones to eight significant digits (already out of range)."""
    return unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text


class _Tag:
    """A parsed markup token. ``name`` is empty for comments, doctypes and truncated tags."""

    def __init__(self, markup: str):
        match = _TAG.match(markup)
        closing, name, raw_attributes = match.groups() if match else ("", "", "")
        self.name = name.lower()
        self.closing = bool(closing)
        self.self_closing = raw_attributes.endswith("/")
        self.childless = self.name in VOID or self.name in _RAW_TEXT
        self.attributes: dict[str, str] = {}
        for key, *values in _ATTRIBUTE.findall(raw_attributes):
            # Unlike in text, "&copy=1" and "&notes" are not decoded in attributes: they are usually part of a URL.
            value = _ENTITY.sub(
                lambda m: (
                    _decode_char_refs(m[0]) if m[1][0] == "#" or m[1] in html5 else m[0]
                ),
                "".join(values),
            )
            self.attributes.setdefault(key.lower(), value)


class _TagCache(dict):
    """A bounded cache that avoids reparsing the short tags repeated across a site's pages."""

    def __missing__(self, markup: str) -> _Tag:
        if len(self) > 10_000:
            self.clear()
        return (
            self.setdefault(markup, _Tag(markup)) if len(markup) < 500 else _Tag(markup)
        )


_SEEN_TAGS = _TagCache()


class _TreeBuilder:
    def __init__(self) -> None:
        self.document = Element("#document")
        html = SubElement(self.document, "html")
        self.frame = {
            "html": html,
            "head": SubElement(html, "head"),
            "body": SubElement(html, "body"),
        }
        self.open = [self.frame["head"]]
        # Active formatting elements (no end tag seen yet): one list for the body and one per open cell.
        self.formatting: list[list[Element]] = [[]]
        self.has_paragraphs = False

    def text(self, text: str) -> None:
        parent = self.open[-1]
        index = len(parent)
        if parent.tag in _NOT_SIMPLY_FILLED or self.formatting[-1]:
            if parent.tag == "pre" and not parent.text and not index:
                text = text.removeprefix("\n")
            if text.strip(" \t\n\f") or parent.tag not in _NOT_SIMPLY_FILLED:
                if parent.tag == "head":
                    self.open[:] = [self.frame["body"]]
                self._reopen_formatting()
                parent, index = self._insertion_point()
        if index:
            parent[index - 1].tail = (parent[index - 1].tail or "") + text
        else:
            parent.text = (parent.text or "") + text

    def start(self, tag: _Tag, content: str = "") -> None:
        name = tag.name
        if (
            self.open[0].tag == "head"
            and name not in METADATA
            and name not in ("html", "head")
        ):
            self.open[:] = [self.frame["body"]]
        if name in self.frame:
            self.frame[name].attrib = tag.attributes | self.frame[name].attrib
            return
        if name in IMPLIED_ENDS:
            self._close(*IMPLIED_ENDS[name])
        if name in BLOCKS:
            if self.has_paragraphs:
                self._close(("p",), END_SCOPES["p"])
            self.has_paragraphs |= name == "p"
            current = self.open[-1].tag
            if (name in HEADINGS and current in HEADINGS) or (
                name == "table" and current in TABLE_FRAME
            ):
                self.end(name)
        elif name in TABLE_PARTS:
            if not self._enter_table(name):
                return
        elif self.formatting[-1] and name not in METADATA:
            if name == "a":
                self._end_formatting("a")
            self._reopen_formatting()
        element = self._insert(name, tag.attributes)
        if tag.childless or self.closes_itself(tag):
            element.text = content
            self._pop_to(len(self.open) - 1)
        elif name in FORMATTING:
            active_formatting = self.formatting[-1]
            duplicates = [
                other
                for other in active_formatting
                if other.tag == name and other.attrib == tag.attributes
            ]
            if len(duplicates) == 3:
                active_formatting.remove(duplicates[0])
            active_formatting.append(element)

    def closes_itself(self, tag: _Tag) -> bool:
        """Check whether a start tag is self-closing. The trailing slash only takes effect in SVG and MathML."""
        return tag.self_closing and self._depth_of(("svg", "math"), ()) > 0

    def end(self, name: str) -> None:
        if self.open[-1].tag == name and name not in _NOT_SIMPLY_CLOSED:
            self.open.pop()
        elif name in FORMATTING:
            self._end_formatting(name)
        elif name == "br":
            self.start(_Tag("br>"))
        elif name not in self.frame:
            closed = self._close(
                HEADINGS if name in HEADINGS else (name,),
                END_SCOPES.get(name, STRUCTURAL),
            )
            if name == "p" and not closed and self.open[0].tag == "body":
                self._insert("p", {})
                self.open.pop()

    def _insertion_point(self) -> tuple[Element, int]:
        """Return the parent and child index at which to insert content.

        Content is appended to the current element, except that table content outside any cell is inserted before
        the table (foster parenting).
        """
        current = self.open[-1]
        if current.tag in TABLE_FRAME and (depth := self._depth_of(("table",), ())):
            parent = self.open[depth - 1]
            if len(parent) and parent[-1] is self.open[depth]:
                return parent, len(parent) - 1
        return current, len(current)

    def _insert(self, name: str, attributes: dict[str, str]) -> Element:
        element = Element(name, attributes)
        if (
            self.open[-1].tag in TABLE_FRAME
            and name not in TABLE_PARTS
            and name not in METADATA
        ):
            parent, index = self._insertion_point()
            parent.insert(index, element)
        else:
            self.open[-1].append(element)
        # Template content is not part of the document, so collect it in a detached element.
        self.open.append(Element(name) if name == "template" else element)
        if name in CELLS:
            self.formatting.append([])
        return element

    def _depth_of(self, names: Container[str], scope_boundaries: Container[str]) -> int:
        """Return the depth of the innermost open element whose tag is in ``names``, or 0 if none is in scope."""
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.open[depth].tag
            if name in names:
                return depth
            if name in scope_boundaries:
                break
        return 0

    def _pop_to(self, depth: int) -> None:
        while len(self.open) > depth:
            if self.open.pop().tag in CELLS:
                self.formatting.pop()

    def _close(self, names: Container[str], scope_boundaries: Container[str]) -> bool:
        depth = self._depth_of(names, scope_boundaries)
        if depth:
            self._pop_to(depth)
        return depth > 0

    def _enter_table(self, name: str) -> bool:
        """Make a table part's required parent the current element, inserting it if it was omitted."""
        parent_tag = TABLE_PARENTS.get(name, "table")
        if depth := self._depth_of(
            TABLE_SECTIONS if parent_tag == "tbody" else (parent_tag,), ("table",)
        ):
            self._pop_to(depth + 1)
        elif parent_tag != "table" and self._enter_table(parent_tag):
            self._insert(parent_tag, {})
        else:
            return False
        return True

    def _reopen_formatting(self) -> None:
        active_formatting = self.formatting[-1]
        start = len(active_formatting)
        while start and active_formatting[start - 1] not in reversed(self.open):
            start -= 1
        active_formatting[start:] = [
            self._insert(element.tag, element.attrib)
            for element in active_formatting[start:]
        ]

    def _end_formatting(self, name: str) -> None:
        """Close a formatting element and reparent any blocks still open in it, keeping their existing text formatted."""
        active_formatting = self.formatting[-1]
        matches = [other for other in active_formatting if other.tag == name]
        if not matches or (
            matches[-1] in self.open and not self._depth_of((name,), SCOPE)
        ):
            return
        element = matches[-1]
        active_formatting.remove(element)
        if element is self.open[-1]:
            self.open.pop()
        elif element in self.open:
            chain = self.open[self.open.index(element) :]
            del self.open[-len(chain) :]
            blocks = {
                block: parent
                for parent, block in pairwise(chain)
                if block.tag in STRUCTURAL and block in parent
            }
            for block, parent in blocks.items():
                parent.remove(block)
            for block in blocks:
                wrapper = SubElement(
                    self._insert(block.tag, block.attrib), name, element.attrib
                )
                wrapper.text, wrapper[:] = block.text, block[:]


def parse_html(html: str) -> Element:
    """Parse a page into a document node with a single ``html`` child. Truncated input yields a partial tree."""
    html = html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    builder, offset = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, offset):
        start, end = markup.span()
        if start > offset:
            builder.text(_decode_char_refs(html[offset:start]))
        tag, offset = _SEEN_TAGS[markup[1]], end
        if tag.closing:
            builder.end(tag.name)
        elif tag.name in _RAW_TEXT and not builder.closes_itself(tag):
            offset = _RAW_TEXT[tag.name].match(html, end).end()
            builder.start(
                tag,
                (
                    _decode_char_refs(html[end:offset])
                    if tag.name in ("title", "textarea")
                    else html[end:offset]
                ),
            )
        elif tag.name:
            builder.start(tag)
    if offset < len(html):
        builder.text(_decode_char_refs(html[offset:]))
    return builder.document
