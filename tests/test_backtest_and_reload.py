"""The back-test, reloaded filings and the screen of changed groups, against plain versions."""

import os

from pyspark.sql import functions as F

from insiderscan.operators import enrich, screen
from insiderscan.plans import backtest, loading
from insiderscan.streaming.filing_stream import stream_filing_extract
from tests.test_replay import plain_screen


def table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def test_backtest_uses_the_first_quote_after_each_arrival(spark, sf0001):
    rows = table(spark, sf0001, "insider_txns").join(table(spark, sf0001, "txn_arrivals"), "id").toPandas()
    quotes = {}
    for q in enrich.valid_feed_quotes(table(spark, sf0001, "quote_feed")).where("average_volume <> 0").collect():
        quotes.setdefault(q.symbol, []).append((q.seen_at, q.quote_id, q.average_volume, q.market_cap))
    found = [min((q for q in quotes.get((s or "").strip().upper(), []) if q[0] >= at), default=(None, None, 0, 0))
             for s, at in zip(rows["symbol"], rows["arrived_at"])]
    rows["quote_id"], rows["average_volume"], rows["market_cap"] = ([f[i] for f in found] for i in (1, 2, 3))
    judged = rows[(rows["average_volume"] != 0) & rows["symbol"].fillna("").ne("") & rows["acquired_or_disposed"].notna() & rows["date"].notna()]
    want = {(r.id, int(r.quote_id), r.average_volume, r.market_cap) for r in plain_screen(judged).itertuples()}
    got = backtest.backtest_screen(spark, sf0001).select("id", "quote_id", "average_volume", "market_cap").collect()
    assert want and len(got) == len(want) and {tuple(r) for r in got} == want


def test_reloaded_filings_hold_what_their_pages_say(spark, sf0001):
    stored, pages = table(spark, sf0001, "insider_txns"), table(spark, sf0001, "filing_pages")
    fresh = {(r.url, r.txn_pos): r for r in stream_filing_extract(spark, sf0001).collect()}
    again = {url for url, _ in fresh}
    old, want = {}, []
    columns = ["url", "txn_pos", "symbol", "number_of_shares", "market_cap", "average_volume", "reloaded"]
    for r in sorted(stored.collect(), key=lambda r: r.id):
        old.setdefault((r.url, r.txn_pos), r)
        if r.url not in again:
            want.append(tuple(r[c] for c in columns[:-1]) + (False,))
    urls = {url for url, _ in old}
    for key, r in fresh.items():
        if key[0] in urls:
            was = old.get(key)
            same = was is not None and None not in (was.symbol, r.symbol) and was.symbol.strip().upper() == r.symbol.strip().upper()
            want.append((*key, r.symbol, r.number_of_shares, *((was.market_cap, was.average_volume) if same else (0, 0)), True))
    result = loading.reload_filings(stored, pages)
    rows = result.collect()
    assert sorted(map(repr, (tuple(r[c] for c in columns) for r in rows))) == sorted(map(repr, want))
    assert len({r.id for r in rows}) == len(rows) and any(r.reloaded for r in rows)
    twice = loading.reload_filings(result.drop("reloaded"), pages)
    assert sorted(map(repr, twice.collect())) == sorted(map(repr, rows))


def test_screening_changed_groups_equals_the_full_screen_each_day(spark, sf0001):
    txns, seen = table(spark, sf0001, "insider_txns"), table(spark, sf0001, "screened_txns")
    times = table(spark, sf0001, "txn_arrivals").toPandas()
    cuts = list(times["id"].quantile([0.5, 0.7, 0.72, 1.0]).astype(int))
    before, kept = txns.limit(0), txns.limit(0)
    for i, cut in enumerate(cuts):
        after = txns.where(F.col("id") <= cut)
        if i == 2:  # market data that arrives late changes stored rows, too
            after = after.withColumn("average_volume", F.when(F.col("id") % 50 == 0, 10 ** 6).otherwise(F.col("average_volume")))
        full = screen.screen_cluster_buys(after, seen)
        part = screen.screen_changes(after, seen, screen.changed_groups(before, after, kept))
        rows = full.collect()
        assert sorted(map(repr, part.collect())) == sorted(map(repr, rows))
        kept = spark.createDataFrame(rows, txns.schema)
        before, seen = after, seen.unionByName(kept)


def test_a_thousand_rounds_take_few_jobs(spark):
    symbols = [f"S{i}" for i in range(1000)]
    txns = spark.createDataFrame([(10 * i + j, None, s, 0, 0) for i, s in enumerate(symbols) for j in range(3)],
                                 "id long, date date, symbol string, average_volume long, market_cap long")
    quotes = spark.createDataFrame([(s, 5, 7) for s in symbols], "symbol string, average_volume long, market_cap long")
    spark.sparkContext.setJobGroup("rounds", "rounds")
    result = enrich.backfill_until_stable(txns, quotes, "2023-12-29", batch=3)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("rounds"))
    spark.sparkContext.setJobGroup("other", "other")
    assert result.pending_after_round == [*range(2997, -1, -3), 0] and jobs < 50
    assert result.table.where("average_volume = 5 and market_cap = 7").count() == 3000
