"""Back-test of the cluster screen with the market data that was known when it would have run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insiderscan.functions.text import normalize_symbol
from insiderscan.operators import enrich as E
from insiderscan.operators import screen as S
from insiderscan.operators.joins import materialize
from insiderscan.schemas import TXN_COLUMNS
from insiderscan.sources.tables import read_table


def next_quotes(rows: DataFrame, quotes: DataFrame) -> DataFrame:
    """``rows`` with ``quote``: the first of ``quotes`` for their symbol at or after ``arrived_at``, or null.

    Reads ``symbol`` and ``arrived_at`` of ``rows``; ``quotes`` are valid ones with a volume. Of quotes received at the same
    time the smallest ``quote_id`` counts. A busy symbol's rows and quotes never all meet: both are dealt by symbol and
    day, where a row looks for a later quote of its day, and else takes the first one of the next day that has any.
    """
    quote = F.struct("seen_at", "quote_id", "average_volume", "market_cap")
    days = (quotes.groupBy("symbol", "seen_at").agg(F.min(quote).alias("quote"))
            .groupBy("symbol", F.to_date("seen_at").alias("day")).agg(F.sort_array(F.collect_list("quote")).alias("quotes")))
    by_day = Window.partitionBy("symbol").orderBy("day")
    first_arrival = F.lit(rows.agg(F.min(F.to_date("arrived_at"))).first()[0]).cast("date")
    start = F.coalesce(F.date_add(F.lag("day").over(by_day), 1), F.least(first_arrival, "day"))
    # One row per symbol and day: the day's own quotes, and the first of the next day that has some.
    known = (days.withColumn("later", F.lead(F.get("quotes", F.lit(0))).over(by_day))
             .withColumn("start", start).withColumn("on", F.explode(F.sequence("start", "day")))
             .select(F.col("symbol").alias("_symbol"), F.col("on").alias("_day"), "quotes", "later"))
    joined = rows.join(known, (normalize_symbol("symbol") == F.col("_symbol")) & (F.to_date("arrived_at") == F.col("_day")), "left")
    found = F.get(F.filter("quotes", lambda q: q["seen_at"] >= F.col("arrived_at")), F.lit(0))
    return joined.select(*rows.columns, F.coalesce(found, "later").alias("quote"))


def backtest_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that the full screen keeps when each is judged by the first market data after its arrival."""
    arrivals = read_table(spark, data_dir, "txn_arrivals").where("arrived_at is not null").groupBy("id").agg(F.min("arrived_at").alias("arrived_at"))
    rows = materialize(read_table(spark, data_dir, "insider_txns").join(arrivals, "id"), "arrived")
    quotes = E.valid_feed_quotes(read_table(spark, data_dir, "quote_feed")).where("average_volume <> 0 and seen_at is not null")
    judged = next_quotes(rows, quotes).select(
        *[F.coalesce(f"quote.{c}", F.lit(0)).alias(c) if c in ("market_cap", "average_volume") else F.col(c) for c in TXN_COLUMNS],
        F.col("quote.quote_id").alias("quote_id"))
    judged = materialize(S.candidates(judged), "judged")
    return S.cluster_filter(judged, rows=S.liquidity_filter(judged)).select(*TXN_COLUMNS, "quote_id")
