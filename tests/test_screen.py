"""The cluster screen on hand-made transactions (one date, thresholds just passed unless stated)."""

import datetime as dt

from insiderscan.operators import screen as S
from insiderscan.schemas import TXN_SCHEMA

DAY = dt.date(2020, 9, 11)
VOL, CAP = 90_001, 250_000_001

# symbol -> (codes, volume, cap, rows expected to be kept)
CASES = {
    "TWO": (["A", "A"], VOL, CAP, 2),
    "ONE": (["A"], VOL, CAP, 0),
    "EDGE": (["A"] * 4 + ["D"], VOL, CAP, 0),
    "FIVE": (["A"] * 5 + ["D"], VOL, CAP, 5),
    "SELL": (["A"] * 9 + ["D"] * 2, VOL, CAP, 11),
    "ONLYD": (["D", "D"], VOL, CAP, 0),
    "BLANK": (["", ""], VOL, CAP, 2),
    "NULLS": (["A", None, None], VOL, CAP, 0),
    "VOL": (["A", "A"], 90_000, CAP, 0),
    "CAP": (["A", "A"], VOL, 250_000_000, 0),
    "PEND": (["A", "A"], 0, CAP, 0),
}


def txn(i, symbol, code, vol=VOL, cap=CAP, date=DAY, url=None):
    return (i, date, symbol, None, code, None, None, url or f"u{i}", "Non_Derivative_Transaction", cap, vol, 0)


def case_table(spark):
    # Made-up transactions for the test.
    rows, i = [], 0
    for symbol, (codes, vol, cap, _) in CASES.items():
        for code in codes:
            i += 1
            rows.append(txn(i, symbol, code, vol, cap))
    return spark.createDataFrame(rows, TXN_SCHEMA)


def test_screen_golden_cases(spark):
    kept = S.screen_cluster_buys(case_table(spark))
    got = {r.symbol: r["count"] for r in kept.groupBy("symbol").count().collect()}
    want = {s: c[3] for s, c in CASES.items() if c[3]}
    assert got == want


def test_acquisitions_only(spark):
    kept = S.screen_cluster_buys(case_table(spark), acquisitions_only=True)
    assert kept.where("acquired_or_disposed <> 'A'").count() == 0
    assert kept.where("symbol = 'SELL'").count() == 9


def test_incremental_screen(spark):
    base = [txn(1, "TWO", "A"), txn(2, "TWO", "A")]
    first = S.screen_cluster_buys(spark.createDataFrame(base, TXN_SCHEMA))
    assert first.count() == 2
    seen = first
    third = spark.createDataFrame(base + [txn(3, "TWO", "A")], TXN_SCHEMA)
    assert S.screen_cluster_buys(third, seen=seen).count() == 0
    fourth = spark.createDataFrame(base + [txn(3, "TWO", "A"), txn(4, "TWO", "A")], TXN_SCHEMA)
    assert sorted(r.id for r in S.screen_cluster_buys(fourth, seen=seen).collect()) == [3, 4]


def test_rerun_without_new_rows_is_empty(spark):
    t = case_table(spark)
    kept = S.screen_cluster_buys(t)
    assert S.screen_cluster_buys(t, seen=kept).count() == 0


def test_new_rows_null_safe_and_keeps_repeats(spark):
    rows = [txn(1, "X", None), txn(1, "X", None), txn(2, "X", "A")]
    df = spark.createDataFrame(rows, TXN_SCHEMA)
    seen = spark.createDataFrame([txn(2, "X", "A"), txn(2, "X", "A")], TXN_SCHEMA)
    got = sorted(r.id for r in S.new_rows(df, seen).collect())
    assert got == [1, 1]


def test_ratio_threshold_integer_form():
    assert S.ratio_threshold(0.8) == 160001
    for a in range(0, 60):
        for d in range(0, 20):
            if a + d == 0:
                continue
            exact = d == 0 or round(a / (a + d), 5) > 0.8
            assert exact == (d == 0 or 200000 * a > 160001 * (a + d)), (a, d)


def test_signal_keys_and_sums(spark):
    kept = S.screen_cluster_buys(case_table(spark))
    keys = {(r.symbol, r.acquired_or_disposed) for r in S.signal_keys(kept).collect()}
    assert ("SELL", "D") in keys and ("BLANK", "") in keys
    sums = {r.symbol: r.rows for r in S.group_sums(kept).collect()}
    assert sums["TWO"] == 2


def test_screen_run_appends_and_guards(spark):
    from insiderscan.plans.screening import run_screen
    from insiderscan.session import new_output_path

    t = case_table(spark)
    screened, signals = new_output_path(spark, "screened"), new_output_path(spark, "signals")
    first = run_screen(t, screened, signals, screened_key=["id"], signal_key=["date", "symbol",
                       "common_stock_or_derivative", "acquired_or_disposed"])
    assert first.screened_written == 20 and first.signals_written == first.signals.count() > 0
    again = run_screen(t, screened, signals, screened_key=["id"])
    assert again.kept.count() == 0 and again.screened_written == 0
    assert spark.read.parquet(screened).count() == 20
    # A clashing signal batch is dropped whole while the screened append still happens.
    more = spark.createDataFrame([txn(100, "TWO", "A"), txn(101, "TWO", "A")], t.schema)
    third = run_screen(more, screened, signals, screened_key=["id"],
                       signal_key=["date", "symbol", "common_stock_or_derivative", "acquired_or_disposed"])
    assert third.screened_written == 2 and third.signals_written == 0
