"""Reporting jobs over the stored transactions: arrival order, duplicates, daily activity, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insiderscan.functions.text import WHITESPACE_CHARS
from insiderscan.operators import ledger as L
from insiderscan.operators import stats as ST
from insiderscan.sources.sinks import write_snapshot
from insiderscan.sources.tables import read_table

# Filings dated on or after this day are the new batch of the conflict check.
NEW_BATCH_FROM = "2023-12-01"


def in_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows ranked by arrival (ascending id), in that order."""
    return L.in_arrival_order(read_table(spark, data_dir, "insider_txns", ["id", "date"]))


def dedup_stored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (url, txn_pos), the earliest copy, written as a new snapshot."""
    deduped = L.dedup_stored_transactions(read_table(spark, data_dir, "insider_txns"))
    return write_snapshot(deduped, "txns-deduplicated")


def daily_insider_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and issuer: acquisitions, disposals and the shares each moved."""
    return ST.daily_insider_activity(read_table(spark, data_dir, "insider_txns"))


def approx_distinct_symbols_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct issuers per day, for dashboards over the full history."""
    return ST.approx_distinct_symbols_per_day(read_table(spark, data_dir, "insider_txns", ["date", "symbol"]))


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per issuer: row count and approximate median and 90th-percentile share count."""
    txns = read_table(spark, data_dir, "insider_txns", ["symbol", "number_of_shares"])
    return ST.approx_trade_size_quantiles(txns)


def reject_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent filings checked against earlier stored rows: each row accepted or rejected with its filing."""
    txns = read_table(spark, data_dir, "insider_txns", ["id", "url", "txn_pos", "date"])
    is_new = F.col("date") >= F.lit(NEW_BATCH_FROM).cast("date")
    new = txns.where(is_new)
    existing = txns.where(~is_new | F.col("date").isNull())
    return L.mark_conflicts(new, existing).select("id", "url", "txn_pos", "accepted")


# Reference SQL (DuckDB dialect), used by the tests.
_WS = WHITESPACE_CHARS.replace("'", "''")

IN_ARRIVAL_ORDER_SQL = "SELECT id, row_number() OVER (ORDER BY id) AS arrival_rank, date FROM insider_txns ORDER BY id"

DEDUP_STORED_TRANSACTIONS_SQL = """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY url, txn_pos ORDER BY id) AS rk,
         count(*) OVER (PARTITION BY url, txn_pos) AS copies
  FROM insider_txns) x
WHERE rk = 1
"""

DAILY_INSIDER_ACTIVITY_SQL = f"""
WITH once AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY url, txn_pos ORDER BY id) AS rk FROM insider_txns) x WHERE rk = 1),
n AS (SELECT date, upper(trim(symbol, '{_WS}')) AS symbol, acquired_or_disposed AS code, number_of_shares
      FROM once WHERE date IS NOT NULL)
SELECT date, symbol, count(*) FILTER (WHERE code = 'A') AS buys, count(*) FILTER (WHERE code = 'D') AS sells,
       CAST(coalesce(sum(number_of_shares) FILTER (WHERE code = 'A'), 0) AS DECIMAL(30,4)) AS shares_bought,
       CAST(coalesce(sum(number_of_shares) FILTER (WHERE code = 'D'), 0) AS DECIMAL(30,4)) AS shares_sold
FROM n WHERE symbol NOT IN ('', 'NONE') GROUP BY ALL
"""

REJECT_CONFLICTS_SQL = """
WITH new AS (SELECT id, url, txn_pos FROM insider_txns WHERE date >= DATE '2023-12-01'),
old AS (SELECT url, txn_pos FROM insider_txns WHERE date < DATE '2023-12-01' OR date IS NULL),
bad AS (SELECT DISTINCT url FROM new WHERE EXISTS (SELECT 1 FROM old WHERE old.url = new.url
                                                  AND old.txn_pos = new.txn_pos)
        UNION SELECT url FROM new GROUP BY url, txn_pos HAVING count(*) > 1)
SELECT id, url, txn_pos, url NOT IN (SELECT url FROM bad) AS accepted FROM new
"""
