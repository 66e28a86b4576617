"""Elements of HTML pages, read inside Spark tasks with the standard library's parser.

Spark has no HTML reader. This step gives a page's text once, and for each element of the asked tags its asked attributes
and the part of that text which it holds. Finding elements, and all that follows, is done with Spark expressions.

Elements without content (``br``, ``img`` ...) hold nothing. An end tag closes the nearest open element of its name, and
is ignored where none is open. Text in scripts, styles and templates is not part of the page's text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa

VOID_TAGS = frozenset("area base br col embed hr img input keygen link meta param source track wbr".split())
HIDDEN_TAGS = frozenset(("script", "style", "template"))

# Text and the tag after it, where neither needs the full parser: no character references, and attributes in double quotes.
# An element that holds nothing but text is taken whole.
PLAIN_TAG = re.compile(r'([^<>&]*+)<(?:/([a-z][a-z0-9]*+)|([a-z][a-z0-9]*+)((?: [a-z][a-z-]*+="[^"<>&]*+")*+))>(?(3)(?:([^<>&]*+)</\3>)?+)')
PLAIN_ATTRIBUTE = re.compile(r' ([a-z-]+)="([^"]*)"')
# Markup inside these may be text, which the full parser tells.
RAW_TAGS = frozenset("iframe noembed noframes noscript plaintext script style textarea title xmp".split())

# What an open element, or the page itself, holds so far.
EMPTY, ONLY_TEXT, MIXED = range(3)
# How many numbers are noted of a listed element.
WIDTH = 5

# An element: its tag and attributes; where its text starts and ends; its place among the listed elements and that of the
# last one inside it; whether all it holds is one piece of text.
ELEMENT = "struct<tag: string, attributes: array<string>, start: int, end: int, place: int, last: int, only_text: boolean>"


def parts(batch, column: int, size: int = 1 << 18):
    """Cut an Arrow batch into parts whose texts in ``column`` have about ``size`` characters, or one longer text.

    The elements of a page take many times its size, so only those of one part are held at a time.
    """
    start = held = 0
    for row, text in enumerate(batch.column(column)):
        held += len(text.as_py() or "")
        if held >= size or row == batch.num_rows - 1:
            yield batch.slice(start, row + 1 - start)
            start, held = row + 1, 0


class PageReader(HTMLParser):
    """Reads pages into columns: an element takes a few numbers in each, not objects of its own."""

    def __init__(self, tags: list[str], attributes: list[str]):
        super().__init__(convert_charrefs=True)
        self._tags, self._attributes = frozenset(tags), attributes

    def read(self, html: str | None) -> tuple[str, list[dict]]:
        """One page's text and its listed elements in document order."""
        texts, elements = self.read_all([html])
        return texts[0].as_py(), elements[0].as_py()

    def read_all(self, pages: Iterable[str | None]) -> tuple[pa.Array, pa.Array]:
        """Each page's text, and its listed elements in document order; malformed markup never raises."""
        # Elements of the same tag and attributes are of one kind. Pages repeat the same few over and over.
        self._kinds: dict[tuple, int] = {}
        self._plain_kinds: dict[tuple[str, str], int] = {}
        self._found = array("i")  # of each element: its kind, start and end, the last one inside it, whether it is only text
        texts, offsets = [], [0]
        for html in pages:
            texts.append(self._read_page(html or ""))
            offsets.append(len(self._found) // WIDTH)
        return pa.array(texts, pa.string()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), self._elements(np.array(offsets)))

    def _elements(self, offsets: np.ndarray) -> pa.Array:
        """The elements of all pages; ``offsets`` tells where those of each page start."""
        kind, start, end, last, only_text = np.array(self._found, np.int32).reshape(-1, WIDTH).T
        first = np.repeat(offsets[:-1], np.diff(offsets))
        width = len(self._attributes)
        tags = pa.array([tag for tag, _ in self._kinds], pa.string())
        attributes = pa.ListArray.from_arrays(pa.array([width * i for i in range(len(tags) + 1)], pa.int32()),
                                              pa.array([value for _, values in self._kinds for value in values], pa.string()))
        numbers = [pa.array(column, pa.int32()) for column in (start, end, np.arange(len(kind)) - first, last - first)]
        return pa.StructArray.from_arrays([tags.take(pa.array(kind)), attributes.take(pa.array(kind)), *numbers, pa.array(only_text != 0)],
                                          ["tag", "attributes", "start", "end", "place", "last", "only_text"])

    def _read_page(self, html: str) -> str:
        self.reset()
        self._texts: list[str] = []
        self._length = self._hidden = 0
        self._open: list[list] = [["", None, EMPTY]]  # tag, where it stands among the found if it is listed, what it holds
        self._parse(html)
        self.close()
        self._leave(0)
        return "".join(self._texts)

    def _parse(self, html: str) -> None:
        """Handle plain tags, nearly all of most pages, at once; give only the rest to the much slower full parser."""
        at = 0
        while at < len(html):
            # What the parser still holds is the start of something longer.
            if not self.rawdata and not self.cdata_elem:
                at = self._read_plain(html, at)
            # At least as much again as it holds, so that a long script is not searched over and over.
            end = html.find(">", at + len(self.rawdata)) + 1 or len(html)
            if at < end:
                self.feed(html[at:end])
            at = end

    def _read_plain(self, html: str, at: int) -> int:
        """Handle the plain tags from ``at`` on; where the first other thing starts."""
        opened_tags, kinds, listed = self._open, self._plain_kinds, self._tags
        for plain in iter(PLAIN_TAG.scanner(html, at).match, None):
            text, closed, opened, attributes, content = plain.groups()
            if opened in RAW_TAGS:
                break
            if text:
                self.handle_data(text)
            if closed:
                if opened_tags[-1][0] == closed:
                    self._leave_last()
                else:
                    self.handle_endtag(closed)
            else:
                kind = None
                if opened in listed:
                    kind = kinds.get((opened, attributes))
                    if kind is None:
                        kind = kinds[opened, attributes] = self._kind_of(opened, PLAIN_ATTRIBUTE.findall(attributes))
                if content is None:
                    self._enter(opened, kind)
                elif opened in VOID_TAGS or opened in HIDDEN_TAGS:
                    self._enter(opened, kind)
                    if content:
                        self.handle_data(content)
                    self.handle_endtag(opened)
                else:
                    opened_tags[-1][2] = MIXED
                    start = self._length
                    if not self._hidden:
                        self._texts.append(content)
                        self._length += len(content)
                    if kind is not None:
                        self._found.extend((kind, start, self._length, len(self._found) // WIDTH, content != ""))
            at = plain.end()
        return at

    def _kind_of(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        """The number of the kind with this tag and these values of the asked attributes."""
        given = {name: value or "" for name, value in attrs}
        if "class" in given:
            given["class"] = " ".join(given["class"].split())
        return self._kinds.setdefault((tag, tuple(given.get(name) for name in self._attributes)), len(self._kinds))

    def _enter(self, tag: str, kind: int | None) -> None:
        """Open an element, which is listed if it has a ``kind``."""
        self._open[-1][2] = MIXED
        at = None
        if kind is not None:
            at = len(self._found)
            self._found.extend((kind, self._length, 0, 0, 0))  # the rest is known when it ends
        self._open.append([tag, at, EMPTY])
        if tag in HIDDEN_TAGS:
            self._hidden += 1
        if tag in VOID_TAGS:
            self._leave_last()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._enter(tag, self._kind_of(tag, attrs) if tag in self._tags else None)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self._leave_last()

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] == tag:
                return self._leave(depth)

    def handle_data(self, data: str) -> None:
        last = self._open[-1]
        if last[2] == EMPTY:
            last[2] = ONLY_TEXT
        if not self._hidden:
            self._texts.append(data)
            self._length += len(data)

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed, so they aren't counted."""
        return j

    def _leave(self, depth: int) -> None:
        """Close the open elements from ``depth`` on."""
        while len(self._open) > depth:
            self._leave_last()

    def _leave_last(self) -> None:
        tag, at, holds = self._open.pop()
        if tag in HIDDEN_TAGS:
            self._hidden -= 1
        if at is not None:
            found = self._found
            found[at + 2], found[at + 3], found[at + 4] = self._length, len(found) // WIDTH - 1, holds == ONLY_TEXT
