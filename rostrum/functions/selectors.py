"""Parse and evaluate the subset of CSS and XPath selectors typically copied from browser developer tools.

CSS: tags, ``*``, ``#id``, ``.class``, compound selectors, and the descendant and ``>`` combinators.
XPath: ``/`` and ``//`` steps on a tag or ``*``, each with optional ``[@id="..."]`` and positional ``[n]`` predicates.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from typing import NamedTuple
from xml.etree.ElementTree import Element

NAME = r"-?(?:[A-Za-z_]|[^\x00-\x7f])(?:[A-Za-z0-9_-]|[^\x00-\x7f])*+"
_TAG = r"(?:\*|[A-Za-z][A-Za-z0-9-]*+)"
_COMPOUND = rf"(?=[*#.A-Za-z])({_TAG})?+((?:[#.]{NAME})*+)"
_PATH_STEP = (
    rf"""(//?)({_TAG})(?:\[@id *= *("[^"]*"|'[^']*')\])?(?:\[([1-9][0-9]*)\])?"""
)
_CLASS_NAME = re.compile(r"[^ \t\n\f\r]+")

# These patterns behave the same in Python and Java, so Spark can validate a table of selectors in the JVM.
SUPPORTED = {
    "css": rf" *{_COMPOUND}(?:(?: *> *| +){_COMPOUND})* *",
    "xpath": rf" *(?:{_PATH_STEP})+ *",
}


def get_class_names(element: Element) -> list[str]:
    """Return an element's class names, split on ASCII whitespace only."""
    names = element.get("class")
    return _CLASS_NAME.findall(names) if names else []


class SelectorStep(NamedTuple):
    """A child or descendant step in a selector, with its tag, id, class and position filters."""

    any_depth: bool
    tag: str
    ids: tuple[str, ...] = ()
    classes: tuple[str, ...] = ()
    position: int = 0

    def matches_below(self, elements: Iterable[Element]) -> Collection[Element]:
        """Apply this step to each of ``elements`` and return the distinct matches."""
        if self.any_depth and not self.position:
            return self._qualified(
                {
                    match
                    for root in elements
                    for match in root.iter(self.tag)
                    if match is not root
                }
            )
        parents = (
            {parent for root in elements for parent in root.iter()}
            if self.any_depth
            else elements
        )
        if not self.position:
            return self._qualified(
                [child for parent in parents for child in parent.findall(self.tag)]
            )
        sibling_groups = (
            self._qualified(parent.findall(self.tag)) for parent in parents
        )
        return [
            siblings[self.position - 1]
            for siblings in sibling_groups
            if len(siblings) >= self.position
        ]

    def _qualified(self, elements: Collection[Element]) -> Collection[Element]:
        for name in self.ids:
            elements = [element for element in elements if element.get("id") == name]
        for name in self.classes:
            elements = [
                element for element in elements if name in get_class_names(element)
            ]
        return elements


class Selector(NamedTuple):
    """A parsed selector that extracts either the text or an attribute of each matching element."""

    syntax: str
    source: str
    steps: tuple[SelectorStep, ...]
    attribute: str | None = None

    def with_source(self, source: str) -> Selector:
        """Return a selector for a new expression with the same syntax and attribute."""
        return (css if self.syntax == "css" else xpath)(source, self.attribute)

    def values(self, document: Element) -> list[str | None]:
        """Return one value per match, in document order. Text is untrimmed; a missing attribute is ``None``."""
        matches = [document]
        for step in self.steps:
            matches = step.matches_below(matches)
        ordered = (
            filter(matches.__contains__, document.iter(self.steps[-1].tag))
            if len(matches) > 1
            else matches
        )
        if self.attribute:
            return [element.get(self.attribute) for element in ordered]
        return ["".join(element.itertext()) for element in ordered]


def _validate_syntax(syntax: str, source: str) -> None:
    if not re.fullmatch(SUPPORTED[syntax], source):
        raise ValueError(f"Unsupported {syntax} selector: {source!r}")


def css(source: str, attribute: str | None = None) -> Selector:
    """Parse a CSS selector. Unsupported syntax raises ``ValueError`` before any page is read."""
    _validate_syntax("css", source)
    steps = []
    for child_combinator, tag, qualifiers in re.findall(rf"(>?) *{_COMPOUND}", source):
        ids, classes = (
            tuple(re.findall(rf"[{prefix}]([^#.]+)", qualifiers)) for prefix in "#."
        )
        steps.append(
            SelectorStep(not child_combinator, tag.lower() or "*", ids, classes)
        )
    return Selector("css", source, tuple(steps), attribute)


def xpath(source: str, attribute: str | None = None) -> Selector:
    """Parse an XPath selector. Unsupported syntax raises ``ValueError`` before any page is read."""
    _validate_syntax("xpath", source)
    steps = [
        SelectorStep(
            axis == "//",
            tag.lower(),
            (quoted_id[1:-1],) if quoted_id else (),
            position=int(position or 0),
        )
        for axis, tag, quoted_id, position in re.findall(_PATH_STEP, source)
    ]
    return Selector("xpath", source, tuple(steps), attribute)
