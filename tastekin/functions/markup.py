"""Declarative field extraction from HTML pages, run inside Spark tasks.

Spark's ``xpath`` functions accept only well-formed XML, so this step runs in Python. It returns
raw strings and leaves selection, casting and validation to Spark expressions.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Elements that never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements implicitly closed by the next start tag of the same name, unless that tag is nested in
# one of the listed containers.
_IMPLICIT_CLOSE_SCOPES = {
    "a": (),
    "dd": ("dl",),
    "dt": ("dl",),
    "li": ("ol", "ul"),
    "option": (),
    "td": ("table",),
    "tr": ("table",),
}
_PARAGRAPH_CLOSING_TAGS = frozenset(
    "div dl form h1 h2 h3 h4 h5 h6 hr li ol p pre table ul".split()
)
# Python cannot parse integers with thousands of digits, so very long character references are
# truncated. Eight digits already exceed the largest Unicode code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{100})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, repr=False)
class _Element:
    tag: str
    attrs: dict[str, str]
    parent: _Element | None
    before: _Element | None
    index: int
    end: int | None = None
    last_child: _Element | None = None
    tail: int | None = None
    texts: list[int] = field(default_factory=list)

    def starts_with(self, attribute: str, prefix: str) -> bool:
        return self.attrs.get(attribute, "").startswith(prefix)


class _ParsedPage(HTMLParser):
    """A page's elements and text nodes in document order. Elements reference text by index."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements: list[_Element] = []
        self._pieces: list[list[str]] = []
        self._current = _Element("", {}, None, None, -1)
        self._open: Counter[str] = Counter()
        self._just_closed: _Element | None = None
        self._in_text = False
        #: Cache keyed by selector and link: whether traversal from an element reaches a match.
        self.trails: dict[tuple[Selector, str], dict[_Element, bool]] = {}
        # The appended comment flushes trailing text and terminates any unclosed comment.
        self.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html) + "<!---->")

    def text(self, index: int) -> str:
        return "".join(self._pieces[index])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _PARAGRAPH_CLOSING_TAGS:
            self._close("p")
        if tag in _IMPLICIT_CLOSE_SCOPES:
            self._close(tag, _IMPLICIT_CLOSE_SCOPES[tag])
        parent = self._current
        attributes = {name: value or "" for name, value in reversed(attrs)}
        self._current = _Element(
            tag, attributes, parent, parent.last_child, len(self.elements)
        )
        parent.last_child = self._current
        self.elements.append(self._current)
        self._open[tag] += 1
        self._just_closed, self._in_text = None, False
        if tag in _VOID_TAGS:
            self._close(tag)

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)

    def handle_comment(self, data: str) -> None:
        self._just_closed, self._in_text = None, False

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as a comment, as browsers do; the base class raises on unknown ones."""
        return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        if self._in_text:
            self._pieces[-1].append(data)
            return
        if self._just_closed:
            self._just_closed.tail = len(self._pieces)
        self._current.texts.append(len(self._pieces))
        self._pieces.append([data])
        self._in_text = True

    def _close(self, tag: str, containers: tuple[str, ...] = ()) -> None:
        if not self._open[tag]:
            return
        to_close = [self._current]
        while to_close[-1].tag != tag:
            if to_close[-1].tag in containers:
                return
            to_close.append(to_close[-1].parent)
        for element in to_close:
            element.end = len(self.elements)
            self._open[element.tag] -= 1
        self._current = to_close[-1].parent
        self._just_closed, self._in_text = to_close[-1], False


@dataclass(frozen=True)
class Selector:
    """Specifies which elements to match and what to extract. All given conditions must hold."""

    tag: str | None = None
    #: Attribute name and exact value.
    attr: tuple[str, str] | None = None
    #: Attribute name and value prefix.
    prefix: tuple[str, str] | None = None
    #: Exact content of one of the element's direct text nodes.
    reads: str | None = None
    #: Selectors for the parent, any ancestor and any preceding sibling, respectively.
    under: Selector | None = None
    within: Selector | None = None
    after: Selector | None = None
    #: ``"text"`` for direct text nodes, ``"tail"`` for the text after the element, ``"@name"`` for
    #: an attribute, or a nested selector for its first value within each matched element.
    take: str | Selector = "text"

    def values(self, page: _ParsedPage, elements: list[_Element]) -> list[str | None]:
        matches = [element for element in elements if self._matches(page, element)]
        if isinstance(self.take, Selector):
            subtrees = (
                page.elements[element.index + 1 : element.end] for element in matches
            )
            return [
                next(iter(self.take.values(page, subtree)), None)
                for subtree in subtrees
            ]
        if self.take == "text":
            return [
                page.text(i)
                for i in sorted(i for element in matches for i in element.texts)
            ]
        if self.take == "tail":
            return [None if e.tail is None else page.text(e.tail) for e in matches]
        name = self.take.removeprefix("@")
        return [element.attrs[name] for element in matches if name in element.attrs]

    def _matches(self, page: _ParsedPage, element: _Element | None) -> bool:
        return (
            element is not None
            and (not self.attr or element.attrs.get(self.attr[0]) == self.attr[1])
            and (not self.tag or element.tag == self.tag)
            and (not self.prefix or element.starts_with(*self.prefix))
            and (
                not self.reads or any(page.text(i) == self.reads for i in element.texts)
            )
            and (not self.under or self.under._matches(page, element.parent))
            and (not self.within or self.within._matches_along(page, element, "parent"))
            and (not self.after or self.after._matches_along(page, element, "before"))
        )

    def _matches_along(self, page: _ParsedPage, element: _Element, link: str) -> bool:
        """Return whether any ancestor or preceding sibling matches, caching results per page."""
        cache = page.trails.setdefault((self, link), {})
        visited = []
        found = False
        while not found and (element := getattr(element, link)):
            if element in cache:
                found = cache[element]
                break
            visited.append(element)
            found = self._matches(page, element)
        cache.update(dict.fromkeys(visited, found))
        return found


def extract_html_fields(pages: DataFrame, **fields: Selector) -> DataFrame:
    """Replace the ``html`` column with one ``array<string>`` column of raw values per field."""
    passthrough = [column for column in pages.schema if column.name != "html"]
    schema = StructType(
        passthrough + [StructField(name, ArrayType(StringType())) for name in fields]
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = {name: [] for name in fields}
            for html in batch["html"]:
                page = _ParsedPage(html.as_py() or "")
                for name, selector in fields.items():
                    values[name].append(selector.values(page, page.elements))
            result = batch.drop_columns(["html"])
            for name, column in values.items():
                result = result.append_column(
                    name, pa.array(column, pa.list_(pa.string()))
                )
            yield result

    return pages.mapInArrow(parse_batches, schema)


# Tasks run this module, so pickle it by value to avoid installing the package on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
