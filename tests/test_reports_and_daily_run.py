"""What came of listings and filings, symbols without market data, and runs that load, enrich and screen."""

import os

import pandas as pd
from pyspark.sql import functions as F

from insiderscan.operators import enrich, screen
from insiderscan.plans import discovery, enrichment, extraction, pipeline, quotes
from insiderscan.schemas import LINE_SCHEMA
from insiderscan.session import new_output_path
from insiderscan.sources.loads import LoadStore
from insiderscan.streaming import ingest
from insiderscan.streaming.logs import table_stream
from tests.pages import GOLDEN_GRID, grid_page, page_table
from tests.test_pages_jobs import LISTING, line_rows
from tests.test_replay import plain_screen

SHARES, HEADING = ("Transaction Shares", "5"), ("Non Derivative Transaction", None)


def test_each_fault_of_a_filing_is_named(spark):
    grids = {"good": GOLDEN_GRID, "leading_value": [("Footnote Id", None), ("Value", "1"), HEADING, SHARES],
             "no_section": [SHARES, HEADING], "short_list": [HEADING, SHARES], "no_shares": [HEADING]}
    pages = page_table(spark, [(i, name, grid_page(grid)) for i, (name, grid) in enumerate(grids.items())] + [(9, "unready", "<p>wait</p>")])
    lines = spark.createDataFrame([(i, "f", i, f"2020-01-01|{u}") for i, u in enumerate([*grids, "unready", "absent"])], LINE_SCHEMA)
    found = extraction.extract_filings(lines, pages)
    assert {(r.url, r.page_id, r.reason) for r in found.rejected_records.collect()} == {
        (name, i, name) for i, name in enumerate(grids) if name != "good"} | {("unready", 9, "no_shares")}
    assert {r.url for r in found.transactions.collect()} == {"good", "no_shares", "unready"}


def test_outcome_of_each_listing(spark):
    broken = LISTING.replace('<a href="/doc/2">Bolt</a>', "Bolt")
    pages = page_table(spark, [(1, "good", "<p>wait</p>", 1), (2, "good", LISTING, 2), (3, "broken", broken), (4, "unready", "<p>wait</p>")])
    paths = [new_output_path(spark, x) for x in ("manifest", "rejected", "refetch")]
    found = discovery.run_discovery(line_rows(spark, ["good", " good", "broken", "unready", "absent"]), pages, *paths)
    assert {tuple(r) for r in found.outcomes.collect()} == {
        ("good", "listed", 2, 2), ("broken", "unequal_links", 3, 0), ("unready", "unready", None, 0), ("absent", "absent", None, 0)}
    assert spark.read.text(paths[0]).count() == 2 and spark.read.parquet(paths[1]).count() == 1


def test_coverage_counts_every_entry_once(spark, sf0001):
    lines = [x.strip().split("|") for x in pd.read_parquet(os.path.join(sf0001, "manifest_lines.parquet"))["line"]]
    entries = {tuple(x) for x in lines if len(x) == 2}
    ready = {r.url: r for r in extraction.ready_pages(spark, sf0001).collect()}
    rows = extraction.filings_to_transactions(spark, sf0001).toPandas().groupby("url").size()
    stored = set(pd.read_parquet(os.path.join(sf0001, "insider_txns.parquet"), columns=["url"])["url"])
    want = {}
    for date, url in entries:
        page = ready[url]
        state = "absent" if page.page_id is None else "unready" if not page.ready else "extracted" if url in rows else "rejected"
        day = want.setdefault(date, dict.fromkeys(("listed", "absent", "unready", "rejected", "extracted", "transactions", "stored"), 0))
        for name, n in (("listed", 1), (state, 1), ("transactions", rows.get(url, 0) if state == "extracted" else 0), ("stored", url in stored)):
            day[name] += n
    assert {r.date: {k: v for k, v in r.asDict().items() if k != "date"} for r in extraction.crawl_coverage(spark, sf0001).collect()} == want


def test_unfilled_symbols(spark, sf0001):
    left = quotes.enrich_from_quote_pages(spark, sf0001).toPandas()
    symbol = left["symbol"].fillna("").str.strip().str.upper()
    waits = (left["average_volume"] == 0) & ~symbol.isin(["", "NONE"]) & ~symbol.str.contains("[.,/:]")
    urls = pd.read_parquet(os.path.join(sf0001, "quote_pages.parquet"), columns=["url"])["url"].value_counts()
    want = set()
    for name, rows in left[waits].groupby(symbol[waits]):
        pages = int(urls.get("https://quotes.example/stocks/quote/" + name.lower(), 0))
        want.add((name, len(rows), rows["date"].dropna().min(), pages, "unusable" if pages else "absent"))
    assert want and {tuple(r) for r in quotes.unfilled_symbols(spark, sf0001).collect()} == want


def kept_plainly(table, seen):
    """The screen's rows, computed with pandas."""
    rows, earlier = ([tuple(r) for r in df.select(table.columns).collect()] for df in (table, seen))
    earlier = set(earlier)
    new = pd.DataFrame([r for r in rows if r not in earlier], columns=table.columns)
    good = new["average_volume"].fillna(0).ne(0) & new["symbol"].fillna("").ne("") & new["acquired_or_disposed"].notna() & new["date"].notna()
    return sorted(plain_screen(new[good])["id"])


def test_full_enrichment_then_one_screen(spark, sf0001):
    seen = spark.read.parquet(os.path.join(sf0001, "screened_txns.parquet"))
    want = kept_plainly(enrichment.backfill_until_stable(spark, sf0001), seen)
    assert want and sorted(r.id for r in enrichment.enrich_until_stable_then_screen(spark, sf0001).collect()) == want


def test_daily_run_and_its_repetition(spark, sf0001):
    lines, pages, stored, seen = (spark.read.parquet(os.path.join(sf0001, f"{t}.parquet"))
                                  for t in ("manifest_lines", "filing_pages", "insider_txns", "screened_txns"))
    feed, loads = enrichment.feed_quotes(spark, sf0001), new_output_path(spark, "loads")
    first = pipeline.daily_run(lines, pages, stored, feed, seen, LoadStore(spark, loads), new_output_path(spark, "daily"))
    kept, loaded = first.screen.kept, first.load.appended.count()
    assert loaded > 0 and first.load.pages_parsed > 0 and first.table.count() == stored.count() + loaded
    assert sorted(r.id for r in kept.collect()) == kept_plainly(first.table, seen)
    again = pipeline.daily_run(lines, pages, first.table, feed, seen.unionByName(kept), LoadStore(spark, loads), new_output_path(spark, "daily"))
    assert (again.load.pages_parsed, again.load.appended.count(), again.screen.kept.count()) == (0, 0, 0)


def test_ingested_filings_reach_the_screen(spark, sf0001):
    stored, pages = (spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")) for t in ("insider_txns", "filing_pages"))
    base = new_output_path(spark, "ingest")
    ingest.start_ingest(table_stream(spark, sf0001, "manifest_lines", LINE_SCHEMA), pages, stored, base, f"{base}/_checkpoint",
                        "2023-12-29").awaitTermination()
    whole = ingest.with_appended(stored, base)
    batch = pipeline.load_then_screen(spark, sf0001)
    kept = screen.screen_cluster_buys(enrich.backfill_quotes(whole, enrichment.feed_quotes(spark, sf0001)),
                                      seen=spark.read.parquet(os.path.join(sf0001, "screened_txns.parquet")))
    loaded = kept.where(F.col("id") > stored.agg(F.max("id")).first()[0])
    columns = ["url", "txn_pos"]
    assert sorted(loaded.select(columns).collect()) == sorted(batch.where("loaded").select(columns).collect()) != []
    assert set(ingest.unreadable_filings(spark, base).collect()) == set(extraction.filing_rejections(spark, sf0001).collect())
