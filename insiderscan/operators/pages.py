"""HTML extraction over a table of fetched pages.

``scan_pages`` reads each page once in a ``mapInArrow`` pass, which lists its elements of the needed tags. Selectors, grids
and tables are then Spark expressions over that list, and the operators below turn them into rows with ``posexplode`` and
apply the clean-up rules.

Only the page columns an extract needs are sent to Python (the projection is applied before the pass), so Parquet prunes
every other column at the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Accumulator, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from insiderscan.functions import markup
from insiderscan.functions.text import strip_text

# The helper travels to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(markup)


class Page:
    """The columns of a read page as expressions: its text, its elements, and which attributes these carry."""

    def __init__(self, attributes: Sequence[str]):
        self.text, self.elements, self._attributes = F.col("_text"), F.col("_elements"), list(attributes)

    def text_of(self, element: Column) -> Column:
        return self.text.substr(element["start"] + 1, element["end"] - element["start"])

    def attribute(self, element: Column, name: str) -> Column:
        return F.get(element["attributes"], F.lit(self._attributes.index(name)))

    def inside(self, element: Column) -> Column:
        """All elements within ``element``, in document order."""
        return F.slice(self.elements, element["place"] + 2, element["last"] - element["place"])

    def find(self, elements: Column, tag: str, key: str = "", value: str = "", pattern: str = "", href: str = "") -> Column:
        """Those ``elements`` of ``tag`` that pass the tests.

        ``href``, a regex searched in that attribute, overrides the other tests. Otherwise the attribute ``key``, if any,
        must have ``value`` (for ``class``, as one of its tokens or as a whole), and ``pattern``, a regex, must be found in an
        element that holds nothing but text.
        """
        def passes(element: Column) -> Column:
            test = element["tag"] == tag.lower()
            if href:
                return test & self.attribute(element, "href").rlike(href)
            if key == "class" and " " not in value:
                test &= F.concat(F.lit(" "), self.attribute(element, key), F.lit(" ")).contains(f" {value} ")
            elif key:
                test &= self.attribute(element, key) == value
            return test & element["only_text"] & self.text_of(element).rlike(pattern) if pattern else test

        return F.filter(elements, passes)


@dataclass(frozen=True)
class Select:
    """Raw texts of every ``tag`` element passing the attribute / sole-text / href tests."""
    name: str
    tag: str
    key: str = ""
    value: str = ""
    pattern: str = ""
    href: str = ""

    def needs(self) -> tuple[set[str], set[str]]:
        return {self.tag.lower()}, {"href"} if self.href else {self.key} - {""}

    def column(self, page: Page) -> Column:
        return F.transform(page.find(page.elements, self.tag, self.key, self.value, self.pattern, self.href), page.text_of)


@dataclass(frozen=True)
class Grid:
    """Label/value grid rows: raw texts of the first and optional second cell of each row."""
    name: str
    row_class: str = "divTr"
    cell_class: str = "divTd"

    def needs(self) -> tuple[set[str], set[str]]:
        return {"div"}, {"class"}

    def column(self, page: Page) -> Column:
        rows = page.find(page.elements, "div", "class", self.row_class)
        cells = F.transform(rows, lambda row: page.find(page.inside(row), "div", "class", self.cell_class))
        return F.transform(F.filter(cells, lambda c: F.size(c) > 0), lambda c: F.struct(
            page.text_of(F.get(c, F.lit(0))).alias("label"), page.text_of(F.get(c, F.lit(1))).alias("value")))


@dataclass(frozen=True)
class Table:
    """First matching table: header texts, data-row cell texts and first link per cell; null without one.

    Headers are the ``th`` texts of the first row, data rows the ``td`` texts of every later row that has some.
    """
    name: str
    tag: str = "table"
    key: str = "class"
    value: str = "table"

    def needs(self) -> tuple[set[str], set[str]]:
        return {self.tag.lower(), "tr", "th", "td", "a"}, {"href", self.key} - {""}

    def column(self, page: Page) -> Column:
        table = F.get(page.find(page.elements, self.tag, self.key, self.value), F.lit(0))
        inside = page.inside(table)
        rows = page.find(inside, "tr")
        headers = F.transform(page.find(page.inside(F.get(rows, F.lit(0))), "th"), page.text_of)
        cells = F.transform(F.slice(rows, F.lit(2), F.size(rows)), lambda row: page.find(page.inside(row), "td"))
        links = F.transform(page.find(inside, "td"), lambda cell: page.attribute(
            F.get(page.find(page.inside(cell), "a", href="^"), F.lit(0)), "href"))
        return F.when(table.isNotNull(), F.struct(
            F.coalesce(headers, F.array().cast("array<string>")).alias("headers"),
            F.transform(F.filter(cells, lambda c: F.size(c) > 0), lambda c: F.transform(c, page.text_of)).alias("rows"),
            F.filter(links, lambda link: link.isNotNull()).alias("links")))


@dataclass(frozen=True)
class Present:
    """Whether the page holds at least one matching element (a readiness marker)."""
    name: str
    tag: str
    key: str = ""
    value: str = ""

    def needs(self) -> tuple[set[str], set[str]]:
        return {self.tag.lower()}, {self.key} - {""}

    def column(self, page: Page) -> Column:
        return F.size(page.find(page.elements, self.tag, self.key, self.value)) > 0


# Readiness markers of the three page kinds.
FILING_MARKER = Present("ready", "abbr", "class", "published")
LISTING_MARKER = Present("ready", "table", "class", "table")

PAGE_KEEP = ("page_id", "url", "attempt", "fetched_at")


def spread(df: DataFrame) -> DataFrame:
    """Spread ``df`` over the number of partitions that ``spark.insiderscan.partitions`` names.

    Unset, as for tables of many files, rows stay in their scan splits and nothing is shuffled. Set it where
    small tables sit in single files and should still keep all cores busy.
    """
    partitions = df.sparkSession.conf.get("spark.insiderscan.partitions", None)
    return df.repartition(int(partitions)) if partitions else df


def scan_pages(pages: DataFrame, extracts: Sequence, keep: Sequence[str] = PAGE_KEEP,
               html_column: str = "html", parsed: Accumulator | None = None) -> DataFrame:
    """Parse every page once and add one column per extract; ``html`` is dropped.

    ``parsed`` counts the pages as tasks parse them, those parsed again after a failure too.
    """
    keep = [k for k in keep if k in pages.columns and k != html_column]
    names = [e.name for e in extracts]
    if len(set(names)) != len(names) or set(names) & set(keep):
        raise ValueError(f"extract names must be unique and differ from kept columns: {names}")
    needs = [e.needs() for e in extracts]
    tags, attributes = (sorted(set().union(*(n[i] for n in needs))) for i in (0, 1))
    src = spread(pages.select(*keep, html_column))
    fields = T.StructType([src.schema[k] for k in keep]).add("_text", "string").add("_elements", T.DataType.fromDDL(f"array<{markup.ELEMENT}>"))

    def read(batches):
        reader = markup.PageReader(tags, attributes)
        for batch in batches:
            if parsed is not None:
                parsed.add(batch.num_rows)
            for part in markup.parts(batch, len(keep)):
                read_pages = reader.read_all(html.as_py() for html in part.column(len(keep)))
                yield pa.RecordBatch.from_arrays([*part.columns[:len(keep)], *read_pages], [*keep, "_text", "_elements"])

    page = Page(attributes)
    return src.mapInArrow(read, fields).select(*keep, *[e.column(page).alias(e.name) for e in extracts])


def explode_items(df: DataFrame, keep: Sequence[str], items: Column | str, pos: str, item: str) -> DataFrame:
    """One row per item of an array, with its position; none where the array is empty or null.

    For arrays that are costly to make. A plain ``posexplode`` or a filter before it makes Spark work each array out twice,
    once to test it and once for its rows.
    """
    return df.select(*keep, F.posexplode_outer(items).alias(pos, item)).where(F.col(pos).isNotNull())


def _explode_texts(scanned: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    return explode_items(scanned, keys, column, "pos", "text").withColumn("pos", F.col("pos").cast("int"))


def select_by_attr(pages: DataFrame, tag: str, key: str, value: str,
                   keys: Sequence[str] = ("page_id",)) -> DataFrame:
    """Text of every ``tag`` element with that attribute value, in document order.

    For ``class`` one token or the whole class string matches. Texts are not stripped.
    """
    scanned = scan_pages(pages, [Select("matches", tag, key, value)], keep=keys)
    return _explode_texts(scanned, "matches", keys)


def select_by_text(pages: DataFrame, tag: str, pattern: str, key: str = "", value: str = "",
                   keys: Sequence[str] = ("page_id",)) -> DataFrame:
    """Elements whose sole text node matches ``pattern`` (searched), with an optional attribute test."""
    scanned = scan_pages(pages, [Select("matches", tag, key, value, pattern=pattern)], keep=keys)
    return _explode_texts(scanned, "matches", keys)


def select_by_href(pages: DataFrame, tag: str, pattern: str,
                   keys: Sequence[str] = ("page_id",)) -> DataFrame:
    """Text of every ``tag`` element whose href matches ``pattern`` (searched)."""
    scanned = scan_pages(pages, [Select("matches", tag, href=pattern)], keep=keys)
    return _explode_texts(scanned, "matches", keys)


def label_value_rows(pages: DataFrame, row_class: str = "divTr", cell_class: str = "divTd",
                     keys: Sequence[str] = ("page_id",)) -> DataFrame:
    """One row per grid row: stripped label of the first cell, stripped value of the second or NULL."""
    scanned = scan_pages(pages, [Grid("grid", row_class, cell_class)], keep=keys)
    return grid_to_rows(scanned, "grid", keys)


def grid_to_rows(scanned: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Explode a scanned grid column into (keys..., pos, label, value) rows."""
    return (explode_items(scanned, keys, column, "pos", "cell")
            .select(*keys, F.col("pos").cast("int").alias("pos"),
                    strip_text("cell.label").alias("label"),
                    strip_text("cell.value").alias("value")))


def unique_headers(headers) -> F.Column:
    """Stripped header texts as map keys: a repeated one gets the first of ``.1``, ``.2`` ... that is still free."""
    stripped = F.transform(headers, lambda h: strip_text(h))

    def free(taken, header):
        numbered = F.transform(F.sequence(F.lit(1), F.size(taken) + F.size(stripped) + 1), lambda n: F.concat(header, F.lit("."), n.cast("string")))
        # Names that stand in the table as they are count as taken too.
        return F.get(F.filter(numbered, lambda name: ~F.array_contains(taken, name) & ~F.array_contains(stripped, name)), F.lit(0))

    return F.aggregate(stripped, F.array().cast("array<string>"), lambda taken, h: F.array_append(
        taken, F.when(F.array_contains(taken, h), free(taken, h)).otherwise(h)))


def table_rows(scanned: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Explode a scanned table into (keys..., row_pos, cells) with cells keyed by header text.

    A row with fewer cells than headers lacks the missing keys; extra cells are ignored.
    """
    headers = unique_headers(F.col(f"{column}.headers"))
    return (explode_items(scanned, [*keys, headers.alias("_headers")], f"{column}.rows", "row_pos", "_cells")
            .select(*keys, F.col("row_pos").cast("int").alias("row_pos"),
                    F.map_from_arrays(
                        F.slice("_headers", 1, F.least(F.size("_headers"), F.size("_cells"))),
                        F.slice(F.transform("_cells", lambda c: strip_text(c)), 1,
                                F.least(F.size("_headers"), F.size("_cells"))),
                    ).alias("cells")))


def html_table(pages: DataFrame, tag: str = "table", key: str = "class", value: str = "table",
               keys: Sequence[str] = ("page_id",)) -> DataFrame:
    """Rows of the first matching table of each page, cells keyed by header text."""
    scanned = scan_pages(pages, [Table("table", tag, key, value)], keep=keys)
    return table_rows(scanned, "table", keys)


def table_link_rows(scanned: DataFrame, column: str, keys: Sequence[str], base_url: str) -> DataFrame:
    """Explode a scanned table's first-per-cell links, prefixed with ``base_url`` verbatim."""
    return (explode_items(scanned, keys, f"{column}.links", "link_pos", "_href")
            .select(*keys, F.col("link_pos").cast("int").alias("link_pos"),
                    F.concat(F.lit(base_url), F.col("_href")).alias("link")))


def table_links(pages: DataFrame, base_url: str, tag: str = "table", key: str = "class",
                value: str = "table", keys: Sequence[str] = ("page_id",)) -> DataFrame:
    """First link of every table cell that has one, made absolute by plain concatenation."""
    scanned = scan_pages(pages, [Table("table", tag, key, value)], keep=keys)
    return table_link_rows(scanned, "table", keys, base_url)


def attach_links(scanned: DataFrame, column: str, keys: Sequence[str],
                 base_url: str) -> tuple[DataFrame, DataFrame]:
    """Pair the n-th link with the n-th data row of each page's table.

    Returns ``(paired, rejected)``. ``paired`` has ``row_pos``, the row's
    ``cells`` keyed by header and its absolute ``link``. Pages whose link count
    differs from their data-row count give no paired rows and one rejected row
    with both counts. Pairing is positional inside each page's arrays, so it
    needs no join.
    """
    headers = unique_headers(F.col(f"{column}.headers"))
    tbl = scanned.where(F.col(column).isNotNull()).select(
        *keys, headers.alias("_headers"), F.col(f"{column}.rows").alias("_rows"),
        F.col(f"{column}.links").alias("_links"))
    equal = F.size("_rows") == F.size("_links")
    rejected = tbl.where(~equal).select(*keys, F.size("_rows").alias("data_rows"),
                                        F.size("_links").alias("links"),
                                        F.lit("unequal_links").alias("reason"))
    width = F.least(F.size("_headers"), F.size("pair.cells"))
    pairs = F.when(equal, F.arrays_zip(F.col("_rows").alias("cells"), F.col("_links").alias("href")))
    paired = (explode_items(tbl, [*keys, "_headers"], pairs, "row_pos", "pair")
              .select(*keys, F.col("row_pos").cast("int").alias("row_pos"),
                      F.map_from_arrays(F.slice("_headers", 1, width),
                                        F.slice(F.transform("pair.cells", lambda c: strip_text(c)), 1, width)
                                        ).alias("cells"),
                      F.concat(F.lit(base_url), F.col("pair.href")).alias("link")))
    return paired, rejected


def cell(cells: str, header: str) -> F.Column:
    """The cell under ``header``, NULL when the row lacks it."""
    return F.try_element_at(F.col(cells), F.lit(header))
