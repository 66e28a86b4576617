"""Enrichment jobs: pending rows, worklists, quote validation and market-data back-fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insiderscan.functions.text import WHITESPACE_CHARS
from insiderscan.operators import enrich as E
from insiderscan.operators import screen as S
from insiderscan.plans.screening import run_screen
from insiderscan.schemas import TXN_COLUMNS
from insiderscan.session import new_output_path
from insiderscan.sources import textfiles
from insiderscan.sources.sinks import write_snapshot
from insiderscan.sources.tables import read_table

# The as-of day of the enrichment jobs over the stored history.
AS_OF = "2023-12-29"


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "insider_txns")


def feed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One chosen quote per symbol from the raw feed."""
    return E.choose_quotes(E.valid_feed_quotes(read_table(spark, data_dir, "quote_feed")))


def pending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows still waiting for market data whose symbol can be looked up."""
    txns = read_table(spark, data_dir, "insider_txns", ["id", "symbol", "date", "average_volume"])
    return E.pending_rows(txns).select("id", "symbol", "date")


def scan_unenriched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projection and predicate pushed to the scan: id, symbol and date of rows with volume 0."""
    return read_table(spark, data_dir, "insider_txns", ["id", "symbol", "date"],
                      where=F.col("average_volume") == 0)


def filter_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows dated from the day before the as-of day on, and undated rows."""
    return E.filter_recent(read_table(spark, data_dir, "insider_txns", ["id", "date"]), AS_OF)


def newest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 140 newest pending rows by id, before any date test."""
    return E.newest_rows(pending_rows(spark, data_dir), E.ROUND_BATCH)


def quote_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote-page URLs of every pending symbol (no batch limit, no date test)."""
    return E.quote_urls(pending_rows(spark, data_dir))


def quote_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote-page URLs of one enrichment round."""
    txns = read_table(spark, data_dir, "insider_txns", ["id", "symbol", "date", "average_volume"])
    return E.quote_worklist(txns, AS_OF, E.ROUND_BATCH)


def write_quote_worklist(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Replace the quote worklist at ``path`` with the current enrichment round's URLs; return what readers now see."""
    textfiles.write_url_list(quote_worklist(spark, data_dir), path)
    return textfiles.read_url_list_version(spark, path)


def validate_quote_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed records with the reason each rejected one fails."""
    return E.validate_quote_feed(read_table(spark, data_dir, "quote_feed")).select(
        "quote_id", "symbol", "average_volume", "market_cap", "reason")


def backfill_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-fill pending rows from the feed and write the result as a new snapshot."""
    updated = E.backfill_quotes(_txns(spark, data_dir), feed_quotes(spark, data_dir))
    return write_snapshot(updated.select(*TXN_COLUMNS), "txns-backfilled")


def pending_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent pending counts before and after a feed back-fill, and whether to go on."""
    return E.pending_progress(_txns(spark, data_dir), feed_quotes(spark, data_dir), AS_OF)


def backfill_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrichment rounds of 140 rows until the recent pending count stops changing; final snapshot."""
    result = E.backfill_until_stable(_txns(spark, data_dir), feed_quotes(spark, data_dir), AS_OF)
    return write_snapshot(result.table.select(*TXN_COLUMNS), "txns-stable")


def enrich_then_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-fill from the feed, then the incremental screen over the updated snapshot."""
    updated = backfill_quotes(spark, data_dir)
    return S.screen_cluster_buys(updated, seen=read_table(spark, data_dir, "screened_txns"))


def enrich_until_stable_then_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full enrichment run: rounds until the recent pending count stops changing, then one screen.

    Writes the enriched table, the pending count after each round, the kept rows and their signal keys.
    """
    result = E.backfill_until_stable(_txns(spark, data_dir), feed_quotes(spark, data_dir), AS_OF)
    counts = enumerate([result.pending_before, *result.pending_after_round])
    write_snapshot(spark.createDataFrame(list(counts), "round int, pending bigint"), "enrichment-rounds")
    table = write_snapshot(result.table.select(*TXN_COLUMNS), "txns-stable")
    return run_screen(table, new_output_path(spark, "screened"), new_output_path(spark, "signals"),
                      earlier=read_table(spark, data_dir, "screened_txns")).kept


def enrich_and_screen_run(txns: DataFrame, feed: DataFrame, snapshot_path: str, screened_path: str,
                          signals_path: str):
    """The enrichment entry point as a job: back-fill from the feed into a new snapshot, then
    screen it and append the screened rows and signal keys (see ``screening.run_screen``)."""
    updated = E.backfill_quotes(txns, E.choose_quotes(E.valid_feed_quotes(feed)))
    snapshot = write_snapshot(updated.select(*TXN_COLUMNS), "txns-backfilled", path=snapshot_path)
    return run_screen(snapshot, screened_path, signals_path)


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests.
_WS = WHITESPACE_CHARS.replace("'", "''")

PENDING_ROWS_SQL = """
SELECT id, symbol, date FROM insider_txns
WHERE average_volume = 0 AND symbol IS NOT NULL AND trim(symbol) <> '' AND upper(symbol) <> 'NONE'
  AND NOT regexp_matches(symbol, '[.,/:]')
"""

SCAN_UNENRICHED_ROWS_SQL = "SELECT id, symbol, date FROM insider_txns WHERE average_volume = 0"

FILTER_RECENT_SQL = "SELECT id, date FROM insider_txns WHERE date IS NULL OR date >= DATE '2023-12-28'"

NEWEST_ROWS_SQL = f"SELECT * FROM ({PENDING_ROWS_SQL}) p ORDER BY id DESC LIMIT 140"

QUOTE_URLS_SQL = f"""
SELECT DISTINCT 'https://quotes.example/stocks/quote/' || lower(trim(symbol, '{_WS}')) AS url
FROM ({PENDING_ROWS_SQL}) p
"""

QUOTE_WORKLIST_SQL = f"""
SELECT DISTINCT 'https://quotes.example/stocks/quote/' || lower(trim(symbol, '{_WS}')) AS url
FROM ({NEWEST_ROWS_SQL}) p WHERE date IS NULL OR date >= DATE '2023-12-28'
"""

_TYPED_FEED = f"""
  SELECT quote_id, upper(trim(symbol, '{_WS}')) AS symbol,
         CASE WHEN regexp_full_match(average_volume, '[0-9]+') THEN try_cast(average_volume AS BIGINT) END
           AS average_volume,
         CASE WHEN regexp_full_match(market_cap_1k, '[0-9]+')
                   AND try_cast(market_cap_1k AS HUGEINT) * 1000 <= 9223372036854775807
              THEN CAST(try_cast(market_cap_1k AS HUGEINT) * 1000 AS BIGINT) END AS market_cap,
         received_at
  FROM quote_feed
"""

VALIDATE_QUOTE_FEED_SQL = f"""
WITH typed AS ({_TYPED_FEED})
SELECT quote_id, symbol, average_volume, market_cap,
       CASE WHEN symbol IS NULL OR symbol = '' THEN 'blank_symbol'
            WHEN average_volume IS NULL THEN 'bad_volume'
            WHEN market_cap IS NULL THEN 'bad_cap'
            WHEN row_number() OVER (PARTITION BY symbol, average_volume, market_cap, received_at
                                    ORDER BY quote_id) > 1 THEN 'repeat' END AS reason
FROM typed
"""

CHOSEN_FEED_QUOTES_SQL = f"""
WITH v AS (SELECT * FROM ({_TYPED_FEED}) x
           WHERE symbol <> '' AND average_volume IS NOT NULL AND market_cap IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY (average_volume <> 0) DESC,
        CASE WHEN average_volume <> 0 THEN received_at END ASC,
        CASE WHEN average_volume <> 0 THEN quote_id END ASC,
        received_at DESC, quote_id DESC) AS rk FROM v)
SELECT symbol, average_volume, market_cap FROM r WHERE rk = 1
"""

BACKFILL_QUOTES_SQL = f"""
WITH q AS ({CHOSEN_FEED_QUOTES_SQL})
SELECT t.id, t.date, t.symbol, t.number_of_shares, t.acquired_or_disposed, t.transaction_share_price,
       t.shares_owned_following_transaction, t.url, t.common_stock_or_derivative,
       CASE WHEN t.average_volume = 0 AND q.symbol IS NOT NULL THEN q.market_cap ELSE t.market_cap END
         AS market_cap,
       CASE WHEN t.average_volume = 0 AND q.symbol IS NOT NULL THEN q.average_volume ELSE t.average_volume END
         AS average_volume,
       t.txn_pos
FROM insider_txns t LEFT JOIN q ON upper(trim(t.symbol, '{_WS}')) = q.symbol
"""

_RECENT_PENDING = """average_volume = 0 AND symbol IS NOT NULL AND trim(symbol) <> ''
  AND upper(symbol) <> 'NONE' AND NOT regexp_matches(symbol, '[.,/:]')
  AND (date IS NULL OR date >= DATE '2023-12-28')"""

PENDING_PROGRESS_SQL = f"""
WITH b AS (SELECT count(*) AS n FROM insider_txns WHERE {_RECENT_PENDING}),
a AS (SELECT count(*) AS n FROM ({BACKFILL_QUOTES_SQL}) u WHERE {_RECENT_PENDING})
SELECT b.n AS pending_before, a.n AS pending_after, a.n <> b.n AS keep_going FROM b, a
"""

ENRICH_THEN_SCREEN_SQL = S.SCREEN_CLUSTER_BUYS_SQL.replace(
    "SELECT t.* FROM insider_txns t", f"SELECT t.* FROM ({BACKFILL_QUOTES_SQL}) t", 1)
