"""Spark page jobs against their plain-Python versions over the small fetched-page tables."""

import os

import pytest

from insiderscan.plans import extraction as X
from insiderscan.plans import quotes as Q
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("folder not present")
    return path


@pytest.fixture(scope="module")
def filings(spark, folder):
    return spark.read.parquet(os.path.join(folder, "filing_pages.parquet")).toPandas()


def test_label_value_rows(spark, folder, filings):
    got = sorted((r.page_id, r.pos, r.label, r.value) for r in X.label_value_rows(spark, folder).collect())
    want = sorted((pid, pos, lab, val) for pid, html in zip(filings.page_id, filings.html)
                  for pos, (lab, val) in enumerate(brute.grid(html)))
    assert got == want


def test_filing_records(spark, folder, filings):
    got = {r.page_id: r.asDict() for r in X.filing_records(spark, folder).collect()}
    assert len(got) == len(filings)
    for pid, html in zip(filings.page_id, filings.html):
        want = brute.record(html)
        g = got[pid]
        assert (g["published"], g["symbol"], g["error"]) == (want["published"], want["symbol"], want["error"]), pid
        if want["error"] is None:
            for k in ("shares", "sections", "prices", "codes", "owned"):
                assert g[k] == want[k], (pid, k)


def test_project_transactions(spark, folder, filings):
    got = sorted((r.page_id, r.txn_pos, r.date, r.symbol, r.number_of_shares, r.acquired_or_disposed,
                  r.transaction_share_price, r.shares_owned_following_transaction, r.common_stock_or_derivative)
                 for r in X.project_transactions(spark, folder).collect())
    want = sorted((pid, *t) for pid, html in zip(filings.page_id, filings.html) for t in brute.transactions(html))
    assert got == want


def test_filings_to_transactions(spark, folder, filings):
    lines = spark.read.parquet(os.path.join(folder, "manifest_lines.parquet")).toPandas()
    wanted = set()
    for line in lines.line:
        parts = line.strip().split("|")
        if len(parts) == 2:
            wanted.add(parts[1])
    by_url = {}
    for rec in filings.itertuples():
        by_url.setdefault(rec.url, []).append((rec.attempt, rec.fetched_at, rec.page_id, brute.is_ready(rec.html)))
    html_of = dict(zip(filings.page_id, filings.html))
    want = []
    for url in wanted & set(by_url):
        pid = brute.choose(by_url[url])[2]
        for pos, date, sym, sh, code, pr, ow, sec in brute.transactions(html_of[pid]):
            want.append((url, pos, date, sym, sh, code, pr, ow, sec))
    got = [tuple(r) for r in X.filings_to_transactions(spark, folder).collect()]
    assert sorted(got) == sorted(want)


def test_ready_pages(spark, folder, filings):
    got = {r.url: (r.page_id, r.ready) for r in X.ready_pages(spark, folder).collect()}
    by_url = {}
    for rec in filings.itertuples():
        by_url.setdefault(rec.url, []).append((rec.attempt, rec.fetched_at, rec.page_id, brute.is_ready(rec.html)))
    for url, (pid, ready) in got.items():
        if url in by_url:
            best = brute.choose(by_url[url])
            assert (pid, ready) == (best[2], best[3]), url
        else:
            assert (pid, ready) == (None, False)


def test_pages_to_quotes(spark, folder):
    pages = spark.read.parquet(os.path.join(folder, "quote_pages.parquet")).toPandas()
    got = {r.page_id: (r.symbol, r.average_volume, r.market_cap) for r in Q.pages_to_quotes(spark, folder).collect()}
    want = {pid: brute.quote(html) for pid, html in zip(pages.page_id, pages.html)}
    assert got == {k: v for k, v in want.items() if v is not None}
