"""Joins on hot keys, and the screen, which ignores partitioning and key skew."""

import datetime as dt

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from insiderscan.operators import screen as S
from insiderscan.operators.joins import keyed_join
from insiderscan.schemas import TXN_SCHEMA


def hot_table(spark, n=3000):
    # Made-up rows for the test: a third of all rows share one key.
    rows = [(i, "HOT" if i % 3 == 0 else f"K{i % 97}", i * 2) for i in range(n)]
    return spark.createDataFrame(rows, "id bigint, k string, v bigint")


def test_join_keeps_rows_and_column_order(spark):
    big = hot_table(spark)
    small = spark.createDataFrame([("HOT", 1)] + [(f"K{j}", j) for j in range(0, 97, 2)], "k string, w bigint")
    for how in ("inner", "left", "left_semi", "left_anti"):
        got = keyed_join(big, small, on=["k"], how=how)
        assert got.columns == ["id", "k", "v"] + (["w"] if how in ("inner", "left") else [])
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, big.join(small, "k", how).select(*got.columns).collect())), how


def plain_screen(rows):
    """The full screen written plainly with pandas."""
    df = pd.DataFrame(rows, columns=["id", "date", "symbol", "code", "vol", "cap"])
    df = df[df["vol"].notna() & (df["vol"] != 0) & df["symbol"].notna() & (df["symbol"] != "")
            & df["code"].notna() & df["date"].notna()]
    if df.empty:
        return set()
    n = df.groupby(["date", "symbol", "code"])["id"].transform("size")
    a = (df["code"] == "A").groupby([df["date"], df["symbol"]]).transform("sum")
    d = (df["code"] == "D").groupby([df["date"], df["symbol"]]).transform("sum")
    keep = (df["vol"] > 90000) & (df["cap"] > 250000000) & (n >= 2) & ((d == 0) | (200000 * a > 160001 * (a + d)))
    return set(df[keep]["id"])


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["HOT", "HOT", "HOT", "abc", "ABC", "", None, "X.Y"]),
              st.sampled_from(["A", "A", "A", "D", "", None]),
              st.sampled_from([0, 90000, 90001, 500000, None]),
              st.sampled_from([250000000, 250000001, 10**10, None]),
              st.sampled_from([dt.date(2023, 12, 1), dt.date(2023, 12, 2), None])),
    min_size=0, max_size=60)


@settings(max_examples=12, deadline=None)
@given(rows_strategy, st.integers(min_value=1, max_value=6))
def test_screen_matches_plain_version_under_any_partitioning(spark, raw, parts):
    rows = [(i + 1, date, sym, None, code, None, None, f"u{i}", "Non_Derivative_Transaction", cap, vol, 0)
            for i, (sym, code, vol, cap, date) in enumerate(raw)]
    df = spark.createDataFrame(rows, TXN_SCHEMA).repartition(parts)
    got = {r.id for r in S.screen_cluster_buys(df).collect()}
    want = plain_screen([(r[0], r[1], r[2], r[4], r[10], r[9]) for r in rows])
    assert got == want
