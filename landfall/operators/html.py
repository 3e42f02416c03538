"""Extract HTML elements from a DataFrame of web pages.

Real-world HTML is not well-formed XML, so Spark's XPath functions cannot parse it. Pages are parsed one at a time
within Arrow batches using the standard library's lenient parser; cleaning and casting are left to Spark expressions.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, MapType, StructType

from landfall.runtime.sizing import spread
from landfall.schemas import INT, STRING, build_struct, drop_fields

# Void elements have no content or end tag. Script and style content is excluded from the page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CODE_TAGS = frozenset({"script", "style"})

# HTML allows these end tags to be omitted. Each start tag maps to (tags it implicitly closes, container tag);
# only elements opened inside the nearest such container are closed.
_CELLS = ("td", "th")
_SECTIONS = ("thead", "tbody", "tfoot")
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_CELLS, (_CELLS, "table")),
    "tr": (("tr", *_CELLS), "table"),
    **dict.fromkeys(_SECTIONS, ((*_SECTIONS, "tr", *_CELLS), "table")),
    "option": (("option",), "select"),
    "optgroup": (("optgroup", "option"), "select"),
}

_ELEMENT_SCHEMA = build_struct(
    chain=STRING,
    position=INT,
    text=STRING,
    attributes=MapType(STRING, STRING),
    cells=ArrayType(build_struct(text=STRING, link_text=STRING)),
)


@dataclass(frozen=True)
class Step:
    """Search the descendants of the previous result for `tag`, and keep the match at `index`.

    An index of None keeps all matches. `attribute` is a (name, value) pair that must match exactly, and
    `has_class` is a CSS class that the element must have.
    """

    tag: str
    index: int | None = 0
    attribute: tuple[str, str] | None = None
    has_class: str | None = None

    def accepts(self, attributes: Mapping[str, str]) -> bool:
        if self.attribute and attributes.get(self.attribute[0]) != self.attribute[1]:
            return False
        return (
            not self.has_class or self.has_class in attributes.get("class", "").split()
        )


SelectorChains = Mapping[str, Sequence[Step]]


@dataclass
class _Element:
    tag: str
    attributes: dict[str, str]
    # Slice bounds into the page's element and text lists; an end of None extends to the end of the page.
    first_child: int
    first_text: int
    end_child: int | None = None
    end_text: int | None = None


class _Page(HTMLParser):
    """Parse a page into elements and text nodes in document order. Closing a parent also closes its open children."""

    def __init__(self, html: str, implied_ends: bool):
        super().__init__()
        self._implied_ends = _IMPLIED_END_TAGS if implied_ends else {}
        self.root = _Element("", {}, 0, 0)
        self._elements: list[_Element] = []
        self._texts: list[str] = []
        self._open = [self.root]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        tags_to_close, container = self._implied_ends.get(tag, ((), ""))
        for tag_to_close in tags_to_close:
            if self._depths[tag_to_close][-1:] > self._depths[container][-1:]:
                self.handle_endtag(tag_to_close)
        attributes = {name: value or "" for name, value in reversed(attrs)}
        element = _Element(tag, attributes, len(self._elements) + 1, len(self._texts))
        self._elements.append(element)
        self._open.append(element)
        self._depths[tag].append(len(self._open))
        if tag in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        closed = not self._depths[tag]
        while not closed:
            element = self._open.pop()
            element.end_child, element.end_text = len(self._elements), len(self._texts)
            self._depths[element.tag].pop()
            closed = element.tag == tag

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag not in _CODE_TAGS:
            self._texts.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Browsers treat '<![...' as a comment, whereas the base class raises on unknown keywords.
        return self.parse_bogus_comment(i, report)

    def text(self, element: _Element) -> str:
        return "".join(self._texts[element.first_text : element.end_text])

    def descendants(self, parents: Sequence[_Element], tag: str) -> Iterator[_Element]:
        """Yield the `tag` descendants of `parents`, without duplicates even if the parents are nested."""
        scanned_end = 0
        for parent in parents:
            end = len(self._elements) if parent.end_child is None else parent.end_child
            yield from (
                e
                for e in self._elements[max(parent.first_child, scanned_end) : end]
                if e.tag == tag
            )
            scanned_end = max(scanned_end, end)

    def select(self, steps: Sequence[Step]) -> list[_Element]:
        selected = [self.root]
        for step in steps:
            matches = (
                e
                for e in self.descendants(selected, step.tag.lower())
                if step.accepts(e.attributes)
            )
            selected = list(
                matches
                if step.index is None
                else islice(matches, step.index, step.index + 1)
            )
        return selected

    def describe(self, element: _Element) -> dict:
        cells = [
            (self.text(cell), next(map(self.text, self.descendants([cell], "a")), None))
            for cell in self.descendants([element], "td")
        ]
        return {
            "text": self.text(element),
            "attributes": element.attributes,
            "cells": cells,
        }


def select_elements(
    pages: DataFrame, html: str, chains: SelectorChains, *, implied_ends: bool = False
) -> DataFrame:
    """Apply named selector chains to the `html` column of a batch or streaming DataFrame, parsing each page once.

    Returns one row per matched element, with the page's other columns plus `chain`, 0-based `position`, untrimmed
    `text`, `attributes` and `cells` (the `text` and first `link_text` of each descendant td). With `implied_ends`,
    an unclosed table row, cell or option ends where the next one starts, as in a browser.
    """
    passthrough_schema = drop_fields(pages.schema, html)
    element_schema = to_arrow_schema(_ELEMENT_SCHEMA)

    def extract_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, elements = [], []
            for row_index, markup in enumerate(batch[html]):
                page = _Page(markup.as_py() or "", implied_ends)
                for chain, steps in chains.items():
                    for position, element in enumerate(page.select(steps)):
                        row_indices.append(row_index)
                        elements.append(
                            {
                                "chain": chain,
                                "position": position,
                                **page.describe(element),
                            }
                        )
            source = batch.select(passthrough_schema.names).take(
                pa.array(row_indices, pa.int32())
            )
            matches = pa.RecordBatch.from_pylist(elements, element_schema)
            yield pa.record_batch(
                [*source.columns, *matches.columns],
                [*passthrough_schema.names, *_ELEMENT_SCHEMA.names],
            )

    return spread(pages).mapInArrow(
        extract_elements, StructType([*passthrough_schema, *_ELEMENT_SCHEMA])
    )
