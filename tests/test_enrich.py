"""Worklists, quote choice and back-fill, including the iterative rounds against a plain-Python loop."""

import datetime as dt
import os

import pandas as pd
import pytest

from insiderscan.operators import enrich as E
from insiderscan.plans import enrichment as EN
from insiderscan.schemas import TXN_SCHEMA

AS_OF = "2020-09-11"


def row(i, symbol, date, vol, cap=0):
    return (i, date, symbol, None, "A", None, None, f"u{i}", "Non_Derivative_Transaction", cap, vol, 0)


def table(spark):
    # Made-up stored rows and quotes for the test.
    d = dt.date
    rows = [row(1, "ABC", d(2020, 9, 10), 0), row(2, "ABC", d(2020, 9, 9), 0), row(3, "ABC", d(2020, 9, 11), 5000),
            row(4, "ABC", d(2020, 9, 11), None), row(5, "XYZ", d(2020, 9, 11), 0)]
    for j, s in enumerate(["NONE", "", "A.B", "A,B", "A/B", "N:A", "none"]):
        rows.append(row(10 + j, s, d(2020, 9, 11), 0))
    return spark.createDataFrame(rows, TXN_SCHEMA)


def quotes(spark):
    return spark.createDataFrame([("ABC", 777, 9_000_000)], "symbol string, average_volume bigint, market_cap bigint")


def test_worklist_golden(spark):
    urls = {r.url for r in E.quote_worklist(table(spark), AS_OF).collect()}
    assert urls == {"https://quotes.example/stocks/quote/abc", "https://quotes.example/stocks/quote/xyz"}


def test_backfill_golden_and_idempotent(spark):
    once = E.backfill_quotes(table(spark), quotes(spark))
    got = {r.id: r.average_volume for r in once.collect()}
    assert got[1] == 777 and got[2] == 777 and got[3] == 5000 and got[4] is None and got[5] == 0
    twice = E.backfill_quotes(once, quotes(spark))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_pending_progress(spark):
    r = E.pending_progress(table(spark), quotes(spark), AS_OF).first()
    assert (r.pending_before, r.pending_after, r.keep_going) == (2, 1, True)


def test_quote_choice_rule(spark):
    t = dt.datetime(2020, 1, 1)
    feed = spark.createDataFrame([
        (1, "abc ", "0", "10", t), (2, "ABC", "500", "11", t + dt.timedelta(hours=1)),
        (3, "ABC", "600", "12", t + dt.timedelta(hours=2)), (4, "ABC", "500", "11", t + dt.timedelta(hours=1)),
        (5, "ZZZ", "0", "1", t), (6, "ZZZ", "0", "2", t + dt.timedelta(days=1)), (7, "QQ", "1.5", "3", t),
        (8, " ", "9", "9", t), (9, "QQ", "7", "1,000", t)],
        "quote_id bigint, symbol string, average_volume string, market_cap_1k string, received_at timestamp")
    chosen = {r.symbol: (r.average_volume, r.market_cap) for r in
              E.choose_quotes(E.valid_feed_quotes(feed)).collect()}
    assert chosen == {"ABC": (500, 11000), "ZZZ": (0, 2000)}
    reasons = {r.quote_id: r.reason for r in E.validate_quote_feed(feed).collect()}
    assert reasons[4] == "repeat" and reasons[7] == "bad_volume" and reasons[8] == "blank_symbol"
    assert reasons[9] == "bad_cap" and reasons[2] is None


def python_rounds(txns: pd.DataFrame, chosen: dict, as_of: dt.date, batch: int = 140):
    """The enrichment loop written plainly over a pandas table."""
    t = txns.copy()
    floor = as_of - dt.timedelta(days=1)

    def norm(s):
        return None if s is None else s.strip().upper()

    def pending_mask(df):
        s = df["symbol"]
        return ((df["average_volume"] == 0) & s.notna() & (s.fillna("").str.strip(" ") != "")
                & (s.fillna("").str.upper() != "NONE") & ~s.fillna("").str.contains(r"[.,/:]"))

    def recent(df):
        return df["date"].isna() | (df["date"] >= floor)

    def count(df):
        return int((pending_mask(df) & recent(df)).sum())

    before = count(t)
    counts = []
    while True:
        p = t[pending_mask(t)].sort_values("id", ascending=False).head(batch)
        p = p[recent(p)]
        symbols = {norm(s) for s in p["symbol"]} & set(chosen)
        hit = (t["average_volume"] == 0) & t["symbol"].map(lambda s: norm(s) in symbols if s is not None else False)
        for idx in t.index[hit]:
            vol, cap = chosen[norm(t.at[idx, "symbol"])]
            t.at[idx, "average_volume"] = vol
            t.at[idx, "market_cap"] = cap
        after = count(t)
        counts.append(after)
        if after == before:
            return t, counts
        before = after


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfill_until_stable_matches_plain_loop(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    if not os.path.isdir(d):
        pytest.skip("folder not present")
    txns = spark.read.parquet(os.path.join(d, "insider_txns.parquet"))
    chosen_df = EN.feed_quotes(spark, d)
    result = E.backfill_until_stable(txns, chosen_df, "2023-12-29")
    pdf = txns.toPandas()
    pdf["average_volume"] = pdf["average_volume"].astype("Int64")
    pdf["market_cap"] = pdf["market_cap"].astype("Int64")
    chosen = {r.symbol: (r.average_volume, r.market_cap) for r in chosen_df.collect()}
    want, counts = python_rounds(pdf, chosen, dt.date(2023, 12, 29))
    assert result.pending_after_round == counts
    got = {r.id: (r.average_volume, r.market_cap) for r in result.table.collect()}
    for rid, vol, cap in zip(want["id"], want["average_volume"], want["market_cap"]):
        exp = (None if pd.isna(vol) else int(vol), None if pd.isna(cap) else int(cap))
        assert got[rid] == exp, rid
