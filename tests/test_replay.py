"""The daily replay of the incremental screen against a plain day-by-day loop."""

import os

import pandas as pd
import pytest

from insiderscan.plans import pipeline as PL

K = 160001


def plain_screen(rows: pd.DataFrame) -> pd.DataFrame:
    """The screen over candidate rows, written plainly with pandas."""
    if rows.empty:
        return rows
    n = rows.groupby(["date", "symbol", "acquired_or_disposed"])["id"].transform("size")
    a = rows.assign(_a=rows["acquired_or_disposed"] == "A").groupby(["date", "symbol"])["_a"].transform("sum")
    d = rows.assign(_d=rows["acquired_or_disposed"] == "D").groupby(["date", "symbol"])["_d"].transform("sum")
    ok = ((rows["average_volume"] > 90000) & (rows["market_cap"] > 250000000) & (n >= 2)
          & ((d == 0) | (200000 * a > K * (a + d))))
    return rows[ok]


@pytest.mark.parametrize("recorded", [False, True])
def test_replay_matches_day_by_day_loop(spark, sf0001, recorded):
    """With arrival days that are recorded, and with those that the ids imply."""
    txns = spark.read.parquet(os.path.join(sf0001, "insider_txns.parquet"))
    seen = spark.read.parquet(os.path.join(sf0001, "screened_txns.parquet"))
    pdf = txns.toPandas()
    if recorded:
        times = pd.read_parquet(os.path.join(sf0001, "txn_arrivals.parquet"))
        arrivals = dict(zip(times["id"], times["arrived_at"].dt.date))
        given = spark.createDataFrame(list(arrivals.items()), "id long, arrival_day date")
    else:
        newest, arrivals, given = None, {}, None
        for i, day in sorted(zip(pdf["id"], pdf["date"])):
            newest = day if newest is None or (pd.notna(day) and day > newest) else newest
            arrivals[i] = newest
    got = {(r.id, str(r.replay_day)) for r in PL.screen_replay(txns, seen, arrivals=given).collect()}
    pdf["arrival_day"] = pdf["id"].map(arrivals)
    seen_keys = {tuple(r) for r in seen.toPandas().astype(object).where(seen.toPandas().notna(), None).itertuples(index=False)}
    cols = list(txns.columns)
    row_keys = [tuple(r) for r in pdf[cols].astype(object).where(pdf[cols].notna(), None).itertuples(index=False)]
    cand = pdf[(pdf["average_volume"].fillna(0) != 0) & pdf["average_volume"].notna() & pdf["symbol"].notna()
               & (pdf["symbol"] != "") & pdf["acquired_or_disposed"].notna() & pdf["date"].notna()
               & pd.Series([k not in seen_keys for k in row_keys], index=pdf.index)]
    emitted = set()
    want = set()
    for day in sorted(cand["arrival_day"].dropna().unique()):
        visible = cand[(cand["arrival_day"] <= day) & ~cand.index.isin(list(emitted))]
        out = plain_screen(visible)
        for idx, rid in zip(out.index, out["id"]):
            emitted.add(idx)
            want.add((rid, str(day)))
    assert got == want
    if recorded:
        key = ["date", "symbol", "common_stock_or_derivative", "acquired_or_disposed"]
        days = pd.DataFrame(want, columns=["id", "day"]).merge(pdf, on="id").dropna(subset=key)
        first = {(*k, d) for k, d in days.groupby(key)["day"].min().items()}
        assert {(*r[:4], str(r.first_day)) for r in PL.replay_signal_keys(spark, sf0001).collect()} == first


def test_replay_group_step_by_step():
    from insiderscan.functions.replay import replay_group

    # Made-up counts for the test. Day 1: one liquid A -- too few. Day 2: a second liquid A
    # arrives -- both are emitted. Day 3: a third liquid A alone never reaches two again.
    entries = [("A", 1, 1, 1), ("A", 2, 1, 1), ("A", 3, 1, 1)]
    assert replay_group("d", "S", entries, K, 2) == [("d", "S", "A", 2)]
    # Disposals hold the ratio down until enough acquisitions arrive; then D rows pass too.
    entries = [("A", 1, 4, 4), ("D", 1, 1, 1), ("A", 2, 1, 1)]
    assert replay_group("d", "S", entries, K, 2) == [("d", "S", "A", 2)]
    entries = [("A", 1, 4, 4), ("D", 1, 2, 2), ("A", 2, 5, 5)]
    assert replay_group("d", "S", entries, K, 2) == [("d", "S", "A", 2), ("d", "S", "D", 2)]
