"""Loads append each filing once, whatever happens between them, and parse only the pages that they need."""

import io
import os
from contextlib import redirect_stdout

import pandas as pd
import pytest
from pyspark.sql import functions as F

from insiderscan.operators import ledger
from insiderscan.operators.joins import probable_matches
from insiderscan.plans import extraction, loading
from insiderscan.plans.loading import load_filings
from insiderscan.schemas import ARCHIVE_SCHEMA, TXN_SCHEMA
from insiderscan.session import new_output_path
from insiderscan.sources import textfiles, versions
from insiderscan.sources.loads import LoadStore


def tables(spark, folder):
    return [spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("manifest_lines", "filing_pages", "insider_txns")]


def plan_of(df):
    text = io.StringIO()
    with redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


def everything(spark, store):
    """All stored rows, archived lines and ids of a store, none of which may occur twice."""
    now = LoadStore(spark, store)
    rows = now.read("transactions", TXN_SCHEMA).collect()
    lines = now.read("archive", ARCHIVE_SCHEMA).select("file_name", "line_no").collect()
    assert len({(r.url, r.txn_pos) for r in rows}) == len({r.id for r in rows}) == len(rows)
    assert len(set(lines)) == len(lines)
    return {(r.url, r.txn_pos) for r in rows}, len(lines)


def test_equal_loads_store_each_transaction_once(spark, sf0001):
    lines, pages, stored = tables(spark, sf0001)
    path = new_output_path(spark, "loads")
    first = load_filings(lines, pages, stored, LoadStore(spark, path))
    after_one = everything(spark, path)
    assert after_one == ({(r.url, r.txn_pos) for r in first.appended.collect()}, lines.count()) and after_one[0]
    again = load_filings(lines, pages, stored, LoadStore(spark, path))
    assert again.pages_parsed == 0 and everything(spark, path) == after_one
    # The same filings listed once more are conflicts, not new rows.
    relisted = load_filings(lines.withColumn("file_name", F.concat(F.lit("again/"), "file_name")), pages, stored, LoadStore(spark, path))
    assert {r.outcome for r in relisted.outcomes.collect()} == {"conflict", "absent", "rejected"}
    assert everything(spark, path)[0] == after_one[0]


def test_a_stopped_load_leaves_nothing_and_can_run_again(spark, sf0001, monkeypatch):
    lines, pages, stored = tables(spark, sf0001)
    path = new_output_path(spark, "loads")

    def stop(self, load):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(LoadStore, "_finish", stop)  # rows and archive are written, but the load is not finished
        with pytest.raises(RuntimeError, match="stopped"):
            load_filings(lines, pages, stored, LoadStore(spark, path))
    assert everything(spark, path) == (set(), 0)
    load_filings(lines, pages, stored, LoadStore(spark, path))
    keys, archived = everything(spark, path)
    assert keys and archived == lines.count()


def test_loads_that_overlap_fail(spark, sf0001):
    table = spark.range(3)
    path = new_output_path(spark, "loads")
    one, other = LoadStore(spark, path), LoadStore(spark, path)
    one.add({"t": table})
    with pytest.raises(RuntimeError, match="changed"):
        other.add({"t": table})
    assert LoadStore(spark, path).read("t", table.schema).count() == 3


def test_one_date_parses_only_its_pages(spark, sf0001):
    lines, pages, stored = tables(spark, sf0001)
    report = load_filings(lines, pages, stored, LoadStore(spark, new_output_path(spark, "loads")), "2023-12-15")
    entries = lines.toPandas()["line"].str.strip().str.split("|", regex=False)
    wanted = {e[1] for e in entries if len(e) == 2 and e[0] == "2023-12-15"}
    fetched = pages.select("url").toPandas()["url"]
    assert 0 < report.pages_parsed == fetched.isin(wanted).sum() < len(fetched) / 4

    known = {(r.url, r.txn_pos) for r in stored.select("url", "txn_pos").collect()}
    rows = pd.DataFrame([r.asDict() for r in extraction.filings_to_transactions(spark, sf0001).collect()])
    chosen = {r.url: r.page_id for r in extraction.ready_pages(spark, sf0001).collect()}
    want = set()
    for url in wanted:
        found = rows[rows["url"] == url]
        outcome = ("absent" if chosen[url] is None else "rejected" if found.empty else
                   "conflict" if known & set(zip(found["url"], found["txn_pos"])) else "loaded")
        want.add((url, chosen[url], outcome, len(found) if outcome == "loaded" else 0))
    assert {tuple(r) for r in loading.load_processing_date(spark, sf0001).collect()} == want


def test_the_page_filter_loses_nothing_and_shuffles_no_page(spark):
    rows = spark.range(20000).select(F.col("id").cast("string").alias("url"), F.lit("<p>").alias("html"))
    keys = rows.where("cast(url as int) % 20 = 0").unionByName(spark.createDataFrame([(None, "")], "url string, html string"))
    found = probable_matches(rows, keys.select("url"), "url")
    got = {int(r.url) for r in found.collect()}
    assert got >= set(range(0, 20000, 20)) and len(got) < 1100 and found.columns == rows.columns
    tree = plan_of(extraction.wanted_scans(rows, keys.select("url"), [])).split("\n(1) ")[0]
    below_parse = tree[tree.index("MapInArrow"):].splitlines()
    assert "BroadcastHashJoin" in below_parse[2] or "BroadcastHashJoin" in below_parse[3]
    assert probable_matches(rows, keys.limit(0), "url").count() == 0


def test_a_batch_reads_only_its_buckets_of_the_key_index(spark, sf0001):
    stored = tables(spark, sf0001)[2]
    batch = stored.where(F.col("url") == stored.first().url).select("url", "txn_pos")
    path = new_output_path(spark, "keys")
    for _ in range(2):
        near = ledger.stored_keys_near(batch, stored, path)
        assert set(batch.collect()) <= set(near.collect()) and near.count() < stored.count() / 4
    plan = plan_of(near)
    assert "PartitionFilters: [isnotnull(bucket" in plan or "PartitionFilters: [bucket" in plan
    assert len(os.listdir(f"{path}/upto-{ledger.max_id(stored)}".removeprefix("file:"))) == 1  # written once


def test_readers_open_only_the_newest_version(spark):
    path = new_output_path(spark, "urls")
    assert textfiles.read_url_list_version(spark, path).count() == 0
    for word in ("a", "b", "c"):
        textfiles.write_url_list(spark.createDataFrame([(word,)], "url string"), path)
    seen = textfiles.read_url_list_version(spark, path)
    assert [r.line for r in seen.collect()] == ["c"] and all("/version=3/" in f for f in seen.inputFiles())
    assert versions.version_numbers(spark, path) == [3, 2, 1]
