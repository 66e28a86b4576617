"""Builders of small page tables for tests; every page here is made up for the tests."""

import datetime as dt

from insiderscan.schemas import PAGE_SCHEMA

T0 = dt.datetime(2020, 9, 11, 16, 0, 0)


def page_table(spark, pages):
    """``pages``: list of (page_id, url, html[, attempt[, fetched_at]])."""
    rows = []
    for p in pages:
        page_id, url, html = p[:3]
        attempt = p[3] if len(p) > 3 else 1
        fetched = p[4] if len(p) > 4 else T0 + dt.timedelta(minutes=page_id)
        rows.append((page_id, url, html, attempt, fetched))
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def grid_page(rows, published="2020-09-11"):
    """A filing page: the published element and one grid row per (label, value-or-None)."""
    cells = []
    for label, value in rows:
        inner = f'<div class="divTd">{label}</div>'
        if value is not None:
            inner += f'<div class="divTd">{value}</div>'
        cells.append(f'<div class="divTr">{inner}</div>')
    pub = f'<abbr class="published">{published}</abbr>' if published is not None else ""
    return f"<html><body><div class='header'>{pub}</div><div class='divTable'>{''.join(cells)}</div><br></body></html>"


# The golden filing grid: a transaction, a holding, then a derivative transaction
# whose price is only a footnote id.
GOLDEN_GRID = [
    ("Issuer Trading Symbol", "ABC"),
    ("Non Derivative Transaction", None),
    ("Transaction Shares", None),
    ("Value", "100"),
    ("Transaction Price Per Share", "9.50"),
    ("Transaction Acquired Disposed Code", "A"),
    ("Shares Owned Following Transaction", "1100"),
    ("Non Derivative Holding", None),
    ("Shares Owned Following Transaction", "777"),
    ("Derivative Transaction", None),
    ("Transaction Shares", "50"),
    ("Footnote Id", None),
    ("@attributes Id", "F1"),
    ("Transaction Acquired Disposed Code", "D"),
    ("Value Owned Following Transaction", "450"),
]
