"""A plain element tree of a page, searched element by element, to check the page jobs against."""

from __future__ import annotations

import re
from html.parser import HTMLParser

# HTML void elements: they never take children, with or without "/>".
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Elements whose text is not page text.
HIDDEN_TEXT_TAGS = frozenset(("script", "style", "template"))


class Element:
    """One element: tag name, attributes and ordered children (elements or strings)."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def iter(self):
        """All descendant elements in document order (pre-order), self excluded."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                if node.children:
                    stack.extend(reversed(node.children))

    def text(self) -> str:
        """All descendant text joined with nothing in between."""
        parts: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.tag not in HIDDEN_TEXT_TAGS and node.children:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def sole_text(self) -> str | None:
        """The element's text when its content is exactly one text node, else None."""
        if len(self.children) == 1 and isinstance(self.children[0], str):
            return self.children[0]
        return None


class Document(Element):
    """The root of a parsed page, with every element indexed by tag in document order."""

    __slots__ = ("by_tag",)

    def __init__(self):
        super().__init__("[document]", {})
        self.by_tag: dict[str, list[Element]] = {}


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Document()
        self.stack = [self.root]

    def _add(self, tag, attrs, push):
        node = Element(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(node)
        self.root.by_tag.setdefault(tag, []).append(node)
        if push and tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_starttag(self, tag, attrs):
        self._add(tag, attrs, True)

    def handle_startendtag(self, tag, attrs):
        self._add(tag, attrs, False)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        kids = self.stack[-1].children
        if kids and isinstance(kids[-1], str):
            kids[-1] += data
        elif data:
            kids.append(data)


def parse(html):
    b = _Builder()
    if html:
        b.feed(html)
        b.close()
    return b.root


def attr_matches(el: Element, key: str, value: str) -> bool:
    """Attribute test. ``class`` is multi-valued: one token, or the whole token list, matches.

    A blank key means no attribute test.
    """
    if not key:
        return True
    got = el.attrs.get(key)
    if got is None:
        return False
    if key == "class":
        tokens = got.split()
        return value in tokens or " ".join(tokens) == value
    return got == value


def find_all(root: Element, tag: str, key: str = "", value: str = "",
             pattern: str = "", href: str = "") -> list[Element]:
    """Elements of ``tag`` in document order.

    ``href`` (a regex searched in the href attribute) overrides the other tests;
    otherwise ``pattern`` (a regex searched in the element's sole text) and the
    attribute test must both hold.
    """
    tag = tag.lower()
    candidates = root.by_tag.get(tag, []) if isinstance(root, Document) else \
        [el for el in root.iter() if el.tag == tag]
    if href:
        rx = re.compile(href)
        return [el for el in candidates if "href" in el.attrs and rx.search(el.attrs["href"])]
    rx = re.compile(pattern) if pattern else None
    out = []
    for el in candidates:
        if not attr_matches(el, key, value):
            continue
        if rx is not None:
            text = el.sole_text()
            if text is None or not rx.search(text):
                continue
        out.append(el)
    return out


def grid_rows(root: Element, row_class: str = "divTr", cell_class: str = "divTd") -> list[tuple[str, str | None]]:
    """Label/value grid: for each row ``div``, raw texts of its first and second cell ``div``."""
    rows = []
    for row in find_all(root, "div", "class", row_class):
        cells = find_all(row, "div", "class", cell_class)
        if not cells:
            continue
        rows.append((cells[0].text(), cells[1].text() if len(cells) > 1 else None))
    return rows


def first_table(root: Element, tag: str = "table", key: str = "class", value: str = "table"):
    """Headers, data rows and first links of the first matching table, or None when absent.

    Headers are the raw ``th`` texts of the table's first row, data rows the raw
    ``td`` texts of every later row that has ``td`` cells, links the first href of
    every ``td`` holding an anchor with an href, in document order.
    """
    tables = find_all(root, tag, key, value)
    if not tables:
        return None
    table = tables[0]
    trs = [el for el in table.iter() if el.tag == "tr"]
    headers: list[str] = []
    rows: list[list[str]] = []
    if trs:
        headers = [el.text() for el in trs[0].iter() if el.tag == "th"]
        for tr in trs[1:]:
            tds = [el for el in tr.iter() if el.tag == "td"]
            if tds:
                rows.append([el.text() for el in tds])
    links = []
    for td in (el for el in table.iter() if el.tag == "td"):
        for a in td.iter():
            if a.tag == "a" and "href" in a.attrs:
                links.append(a.attrs["href"])
                break
    return headers, rows, links
