"""Sketch-based summaries against exact answers."""

import math
import os

from pyspark.sql import functions as F

from insiderscan.functions.text import normalize_symbol
from insiderscan.plans import reports as RP


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r.date: r.symbols for r in RP.approx_distinct_symbols_per_day(spark, sf001).collect()}
    txns = spark.read.parquet(os.path.join(sf001, "insider_txns.parquet"))
    exact = {r.date: r.n for r in txns.where("date is not null and symbol is not null")
             .groupBy("date").agg(F.countDistinct("symbol").alias("n")).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n, d


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    got = {r.symbol: r for r in RP.approx_trade_size_quantiles(spark, sf001).collect()}
    txns = spark.read.parquet(os.path.join(sf001, "insider_txns.parquet"))
    values = {}
    for r in (txns.where("number_of_shares is not null and symbol is not null")
              .select(normalize_symbol("symbol").alias("s"), F.col("number_of_shares").cast("double").alias("v"))
              .where("s <> ''").collect()):
        values.setdefault(r.s, []).append(r.v)
    assert set(got) == set(values)
    for sym, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[sym].rows == n
        tol = max(1, math.ceil(0.01 * n))
        for q, field in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            lo, hi = max(1, target - tol), min(n, target + tol)
            assert vals[lo - 1] <= got[sym][field] <= vals[hi - 1], (sym, field)
