"""Selectors, grids and tables give on every fetched page of the small tables what a plain element tree gives."""

import os

import pytest

from insiderscan.operators import pages as P
from tests import reference_tree as tree

SELECTORS = [
    ("abbr", "class", "published", "", ""), ("div", "class", "divTd", "Owned Following", ""),
    ("a", "", "", "", "^/form4/"), ("td", "", "", "", ""), ("div", "class", "symbol-name", "", ""),
    ("div", "class", "symbol-name bc-show-for-landscape", "", ""),
    ("span", "data-ng-class", "highlightValue('averageVolume')", "", ""),
    ("div", "class", "small-12 large-6 column", "", ""), ("h1", "", "", "", ""), ("title", "", "", "", ""), ("body", "", "", "", ""),
]


def check(pages, keys):
    extracts = [P.Grid("grid"), P.Table("table"), *[P.Select(f"s{i}", *s) for i, s in enumerate(SELECTORS)]]
    scanned = {tuple(r[k] for k in keys): r for r in P.scan_pages(pages, extracts, keep=keys).collect()}
    rows = pages.collect()
    assert len(scanned) == len({tuple(r[k] for k in keys) for r in rows})
    for row in rows:
        got, root = scanned[tuple(row[k] for k in keys)], tree.parse(row.html)
        assert [tuple(x) for x in got.grid] == tree.grid_rows(root)
        assert (got.table and tuple(got.table)) == tree.first_table(root)
        for i, selector in enumerate(SELECTORS):
            assert got[f"s{i}"] == [e.text() for e in tree.find_all(root, *selector)], selector


@pytest.mark.parametrize("table", ["filing_pages", "listing_pages", "quote_pages", "pages"])
def test_same_answers_as_a_plain_tree(spark, data_root, table):
    check(spark.read.parquet(os.path.join(data_root, "sf0.001", f"{table}.parquet")), ["page_id"])


def test_same_answers_on_broken_pages(spark):
    pages = ["", None, "<<<>>>", "<div", "</div></div>", "<a href=>x</a", "<div class=\"divTr\"><div class=divTd>\U0001f600a<div class='x divTd y'>b",
             "<table class=table><tr><td><a>no</a><a href=/1>1</a></td></tr><tr><td>2<td>3</table>", "<table class='a table'></table>",
             "<td>a<!-- -->b<br/>c</td><td></td><script>'<td>'</script>"]
    check(spark.createDataFrame(list(enumerate(pages)), "page_id int, html string"), ["page_id"])
