"""Activity summaries over the stored transactions for dashboards.

All are aggregations with map-side partial results (counts, sums, HyperLogLog
sketches, quantile sketches), so a hot issuer is reduced in every task before
anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insiderscan.functions.text import normalize_symbol
from insiderscan.operators.ledger import dedup_stored_transactions


def daily_insider_activity(txns: DataFrame) -> DataFrame:
    """Per day and normalised issuer: acquisitions, disposals and the shares each moved.

    Re-ingested copies are collapsed first (earliest id per (url, txn_pos));
    symbols blank or ``NONE`` after normalisation are skipped.
    """
    once = dedup_stored_transactions(
        txns.select("id", "url", "txn_pos", "date", "symbol", "acquired_or_disposed", "number_of_shares"))
    code = F.col("acquired_or_disposed")
    shares = F.col("number_of_shares")
    return (once.where(F.col("date").isNotNull())
            .withColumn("symbol", normalize_symbol("symbol"))
            .where(~F.col("symbol").isin("", "NONE"))
            .groupBy("date", "symbol")
            .agg(F.count_if(code == "A").alias("buys"), F.count_if(code == "D").alias("sells"),
                 F.coalesce(F.sum(F.when(code == "A", shares)), F.lit(0)).cast("decimal(30,4)").alias("shares_bought"),
                 F.coalesce(F.sum(F.when(code == "D", shares)), F.lit(0)).cast("decimal(30,4)").alias("shares_sold")))


def approx_distinct_symbols_per_day(txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct issuers per day (HyperLogLog++, relative standard deviation ``rsd``)."""
    return (txns.where(F.col("date").isNotNull() & F.col("symbol").isNotNull())
            .groupBy("date")
            .agg(F.approx_count_distinct("symbol", rsd).cast("double").alias("symbols")))


def approx_trade_size_quantiles(txns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate median / 90th-percentile share count per normalised symbol.

    The quantile sketch's rank error is at most ``rows / accuracy``.
    """
    q = F.percentile_approx(F.col("number_of_shares").cast("double"), [0.5, 0.9], accuracy)
    return (txns.where(F.col("number_of_shares").isNotNull() & F.col("symbol").isNotNull())
            .withColumn("symbol", normalize_symbol("symbol"))
            .where(F.col("symbol") != "")
            .groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("symbol", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))
