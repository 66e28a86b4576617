"""Field specs: declarative per-page extraction.

A field spec names one output column and how to get it from a page:

* ``url``    -- the page's address,
* ``fixed``  -- a constant,
* ``lookup`` -- the values of label/value grid rows with a given label,
  ``|``-joined (or a list when ``is_list``), taken as extracted,
* ``html``   -- the texts of elements picked by a selector, joined with
  newlines after dropping leading empty ones, then optionally split and
  picked, cleaned of regex patterns, reduced to ASCII and re-formatted as a
  date -- always in that order.

``extract_fields`` evaluates a list of specs with one parse per page: every
selector and the grid are gathered in a single ``mapInArrow`` pass, and each
column is then a native expression over those arrays.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insiderscan.functions import text as T
from insiderscan.operators.pages import Grid, Select, scan_pages

FIELD_TYPES = ("url", "fixed", "lookup", "html")

# Names that stand for a delimiter or join character in a spec.
NAMED_CHARS = {"space": " ", "newline": "\n"}


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    value: str = ""
    is_list: bool = False
    tag: str = ""
    attr: str = ""
    attr_value: str = ""
    pattern: str = ""
    href: str = ""
    delimiter: str = ""
    indexes: tuple[int, ...] = ()
    join_char: str = ""
    remove: tuple[str, ...] = ()
    remove_string: str = ""
    date_formats: tuple[str, ...] = ()
    date_output: str = ""

    def __post_init__(self):
        if self.type not in FIELD_TYPES:
            raise ValueError(f"field {self.name!r}: unknown type {self.type!r}; expected one of {FIELD_TYPES}")
        if self.type == "html" and not self.tag:
            raise ValueError(f"field {self.name!r}: an html field needs a tag")

    def selector(self) -> Select:
        return Select(f"_sel_{self.name}", self.tag, self.attr, self.attr_value, self.pattern, self.href)


def lookup_values(grid: Column, label: str) -> Column:
    """Stripped, non-NULL values of grid rows whose stripped label equals ``label``, in grid order."""
    hits = F.filter(grid, lambda c: (T.strip_text(c["label"]) == F.lit(label)) & c["value"].isNotNull())
    return F.transform(hits, lambda c: T.strip_text(c["value"]))


def html_chain(texts: Column, field: Field) -> Column:
    """The clean-up chain of an html field over the raw texts of its matches."""
    out = T.join_texts(texts)
    if field.delimiter or field.indexes:
        delimiter = NAMED_CHARS.get(field.delimiter, field.delimiter)
        join_char = " " if field.join_char == "space" else field.join_char
        out = T.split_pick(out, delimiter, field.indexes, join_char)
    out = T.remove_patterns(out, field.remove, field.remove_string)
    out = T.ascii_only(out)
    if field.date_formats:
        out = T.reformat_date(out, field.date_formats, field.date_output or "yyyy-MM-dd")
    return out


def field_columns(scanned: DataFrame, fields: Sequence[Field], grid: str = "_grid",
                  url: str = "url") -> list[Column]:
    """One Column per field spec over a page scan made by ``scan_for_fields``."""
    cols = []
    for f in fields:
        if f.type == "url":
            col = F.col(url)
        elif f.type == "fixed":
            col = F.lit(f.value)
        elif f.type == "lookup":
            vals = lookup_values(F.col(grid), f.value)
            col = vals if f.is_list else F.array_join(vals, "|")
        else:
            col = html_chain(F.col(f.selector().name), f)
        cols.append(col.alias(f.name))
    return cols


def scan_for_fields(pages: DataFrame, fields: Sequence[Field], keep: Sequence[str],
                    extra: Sequence = ()) -> DataFrame:
    """One parse per page gathering everything ``fields`` (and ``extra`` extracts) need."""
    extracts = list(extra)
    if any(f.type == "lookup" for f in fields):
        extracts.append(Grid("_grid"))
    extracts += [f.selector() for f in fields if f.type == "html"]
    return scan_pages(pages, extracts, keep=keep)


def extract_fields(pages: DataFrame, fields: Sequence[Field],
                   keep: Sequence[str] = ("page_id", "url")) -> DataFrame:
    """One row per page: the kept page columns, then one column per field spec."""
    keep = list(keep) if "url" in keep else list(keep) + ["url"]
    scanned = scan_for_fields(pages, fields, keep)
    names = [f.name for f in fields]
    kept = [k for k in keep if k not in names]
    return scanned.select(*kept, *field_columns(scanned, fields))
