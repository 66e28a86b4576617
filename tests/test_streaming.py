"""Streaming jobs: results independent of batching and arrival order, and restarts that re-emit nothing."""

import datetime as dt
import os

from pyspark.sql import functions as F

from insiderscan.operators import enrich as E
from insiderscan.plans.extraction import extract_wanted
from insiderscan.plans.loading import load_filings
from insiderscan.schemas import LINE_SCHEMA, PAGE_SCHEMA, QUOTE_FEED_SCHEMA, TXN_SCHEMA
from insiderscan.session import new_output_path
from insiderscan.sources.loads import LoadStore
from insiderscan.streaming import filing_stream as FSM
from insiderscan.streaming import ingest
from insiderscan.streaming import manifest_stream as MS
from insiderscan.streaming import quote_stream as QS
from insiderscan.streaming.logs import folder_stream
from tests.pages import GOLDEN_GRID, grid_page, page_table


def drop_in(df, folder):
    """Add one more file to a stream's source folder."""
    df.coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()
    query.stop()


def test_manifest_entries_any_batching(spark):
    # Made-up manifest lines, quotes and pages for the test.
    lines = [(1, "m/1", 1, "2020-09-11|u1 "), (2, "m/1", 2, "2020-09-11|u1"), (3, "m/1", 3, "bad line"),
             (4, "m/2", 1, "\t"), (5, "m/2", 2, "2020-09-10|u1"), (6, "m/3", 1, "2020-09-11|u1\r"),
             (7, "m/3", 2, "a|b|c")]
    base = new_output_path(spark, "entries-test")
    src = f"{base}/src"
    for chunk in (lines[:3], lines[3:5], lines[5:]):
        drop_in(spark.createDataFrame(chunk, LINE_SCHEMA), src)
    run(MS.start_manifest_entries(folder_stream(spark, src, LINE_SCHEMA, max_files=1), f"{base}/out",
                                  f"{base}/q", f"{base}/ck"))
    got = {r.entry: (r.first_line_id, r.date, r.url, r.error) for r in MS.manifest_entries_table(spark, f"{base}/out").collect()}
    assert got == {"2020-09-11|u1": (1, "2020-09-11", "u1", None), "bad line": (3, None, None, "malformed"),
                   "2020-09-10|u1": (5, "2020-09-10", "u1", None), "a|b|c": (7, None, None, "malformed")}
    logged = spark.read.parquet(f"{base}/out").count()
    run(MS.start_manifest_entries(folder_stream(spark, src, LINE_SCHEMA, max_files=1), f"{base}/out",
                                  f"{base}/q", f"{base}/ck"))
    assert spark.read.parquet(f"{base}/out").count() == logged
    assert spark.read.parquet(f"{base}/q").count() == 2


def test_latest_quotes_late_and_repeated_records(spark):
    t = dt.datetime(2020, 1, 1)
    feed = [(1, "abc", "0", "10", t), (2, "ABC", "0", "11", t + dt.timedelta(hours=3)),
            (3, "ABC", "700", "12", t + dt.timedelta(hours=5)), (4, "ABC", "700", "12", t + dt.timedelta(hours=5)),
            (5, "ABC ", "500", "13", t + dt.timedelta(hours=1)), (6, "ZZ", "0", "1", t), (7, "ZZ", "N/A", "1", t)]
    base = new_output_path(spark, "quotes-test")
    src = f"{base}/src"
    for chunk in (feed[:2], feed[2:4], feed[4:]):
        drop_in(spark.createDataFrame(chunk, QUOTE_FEED_SCHEMA), src)
    run(QS.start_latest_quotes(folder_stream(spark, src, QUOTE_FEED_SCHEMA, max_files=1), f"{base}/log", f"{base}/ck"))
    got = {r.symbol: (r.average_volume, r.market_cap, r.quote_id) for r in QS.latest_quotes_table(spark, f"{base}/log").collect()}
    batch = {r.symbol: (r.average_volume, r.market_cap, r.seen_seq) for r in
             E.choose_quotes(E.valid_feed_quotes(spark.createDataFrame(feed, QUOTE_FEED_SCHEMA))).collect()}
    assert got == batch == {"ABC": (500, 13000, 5), "ZZ": (0, 1000, 6)}


def test_filing_extract_prefers_best_attempt_whatever_the_arrival(spark):
    t = dt.datetime(2020, 9, 11, 12)
    better = grid_page(GOLDEN_GRID)
    worse = grid_page(GOLDEN_GRID[:7])
    base = new_output_path(spark, "filing-test")
    src = f"{base}/src"
    arrivals = [
        [(7, "F", worse, 2, t + dt.timedelta(hours=2)), (8, "G", "<p>bot check</p>", 1, t)],
        [(5, "F", better, 1, t), (9, "G", better, 2, t + dt.timedelta(hours=1))],
    ]
    for chunk in arrivals:
        drop_in(page_table(spark, chunk), src)
    run(FSM.start_filing_extract(folder_stream(spark, src, PAGE_SCHEMA, max_files=1), base, f"{base}/ck"))
    rows = FSM.extracted_table(spark, base).collect()
    assert {(r.url, r.page_id) for r in rows} == {("F", 5), ("G", 9)}
    assert len([r for r in rows if r.url == "F"]) == 2


def test_ingest_restart_appends_nothing_twice(spark, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "manifest_lines.parquet"))
    pages = spark.read.parquet(os.path.join(sf0001, "filing_pages.parquet"))
    stored = spark.read.parquet(os.path.join(sf0001, "insider_txns.parquet"))
    names = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    base = new_output_path(spark, "ingest-test")
    src = f"{base}/src"
    half = max(1, len(names) // 2)
    for name in names[:half]:
        drop_in(lines.where(F.col("file_name") == name), src)

    def start():
        run(ingest.start_ingest(folder_stream(spark, src, LINE_SCHEMA, max_files=4), pages, stored, base,
                                f"{base}/ck", "2023-12-29"))

    start()
    commits = f"{base}/ck/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    for name in names[half:]:
        drop_in(lines.where(F.col("file_name") == name), src)
    start()
    start()
    streamed = ingest.appended_rows(spark, base)
    batch = load_filings(lines, pages, stored, LoadStore(spark, new_output_path(spark, "loads")))
    cols = ["url", "txn_pos", "date", "symbol", "number_of_shares", "acquired_or_disposed"]
    assert sorted(map(tuple, streamed.select(*cols).collect())) == sorted(map(tuple, batch.appended.select(*cols).collect()))
    assert streamed.select("url", "txn_pos").distinct().count() == streamed.count()
    ids = [r.id for r in streamed.collect()]
    assert len(set(ids)) == len(ids) and min(ids) > stored.agg(F.max("id")).first()[0]


def test_ingest_stores_the_filings_of_a_micro_batch_before_it_works_on_them(spark, monkeypatch):
    base = new_output_path(spark, "ingest-reads")
    lines = [(i, "run-1", i, f"2023-12-15|https://filings.example/f/{i}") for i in range(1, 6)]
    drop_in(spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string").select(
        *[F.col(f.name).cast(f.dataType) for f in LINE_SCHEMA]), f"{base}/src")
    pages = page_table(spark, [(i, f"https://filings.example/f/{i}", grid_page(GOLDEN_GRID)) for i in range(1, 4)])
    files = []
    monkeypatch.setattr(ingest, "extract_wanted", lambda wanted, *args, **more: files.append(wanted.inputFiles()) or extract_wanted(wanted, *args, **more))
    run(ingest.start_ingest(folder_stream(spark, f"{base}/src", LINE_SCHEMA), pages, spark.createDataFrame([], TXN_SCHEMA), base,
                            f"{base}/ck", "2023-12-29"))
    assert ingest.appended_rows(spark, base).count() == 6
    assert files and all(files)
