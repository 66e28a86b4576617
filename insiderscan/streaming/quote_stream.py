"""Streaming upsert of the raw quote feed into a per-symbol market-data table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from insiderscan.functions.text import WHITESPACE_CHARS
from insiderscan.operators.enrich import valid_feed_quotes
from insiderscan.schemas import QUOTE_FEED_SCHEMA
from insiderscan.session import new_output_path
from insiderscan.streaming.logs import read_log, table_stream, write_batch

_QUOTE = T.StructType([
    T.StructField("average_volume", T.LongType()),
    T.StructField("market_cap", T.LongType()),
    T.StructField("quote_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])
STATE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("first_nonzero", _QUOTE),
    T.StructField("latest", _QUOTE),
])


def start_latest_quotes(feed: DataFrame, log_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep, per symbol, the earliest valid quote with non-zero volume and the latest valid quote.

    A streaming aggregation: Spark's state store holds two quotes per symbol,
    late records still update them, and each micro-batch's changed symbols are
    logged (update mode) for the upsert table.
    """
    valid = valid_feed_quotes(feed)
    payload = F.struct("average_volume", "market_cap", F.col("seen_seq").alias("quote_id"),
                       F.col("seen_at").alias("received_at"))
    order = F.struct("seen_at", "seen_seq")
    state = (valid.groupBy("symbol")
             .agg(F.min_by(payload, F.when(F.col("average_volume") != 0, order)).alias("first_nonzero"),
                  F.max_by(payload, order).alias("latest")))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, log_path, batch_id)

    writer = (state.writeStream.outputMode("update").foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_quotes_table(spark: SparkSession, log_path: str) -> DataFrame:
    """The upserted table: per symbol the most recent state, and the quote the back-fill rule picks."""
    log = read_log(spark, log_path, STATE_SCHEMA)
    current = (log.groupBy("symbol")
               .agg(F.max_by(F.struct("first_nonzero", "latest"), F.col("batch_id")).alias("s")))
    chosen = F.coalesce(F.col("s.first_nonzero"), F.col("s.latest"))
    return current.select("symbol", chosen["average_volume"].alias("average_volume"),
                          chosen["market_cap"].alias("market_cap"), chosen["quote_id"].alias("quote_id"),
                          chosen["received_at"].alias("received_at"))


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quote feed table into the per-symbol market-data table and return it."""
    base = new_output_path(spark, "latest-quotes")
    query = start_latest_quotes(table_stream(spark, data_dir, "quote_feed", QUOTE_FEED_SCHEMA),
                                f"{base}/log", f"{base}/_checkpoint")
    query.awaitTermination()
    query.stop()
    return latest_quotes_table(spark, f"{base}/log")


# Reference SQL (DuckDB dialect) of the final table, used by the tests: the back-fill's
# choice rule applied to the whole feed.
_WS = WHITESPACE_CHARS.replace("'", "''")
STREAM_LATEST_QUOTES_SQL = f"""
WITH v AS (
  SELECT quote_id, upper(trim(symbol, '{_WS}')) AS symbol,
         CASE WHEN regexp_full_match(average_volume, '[0-9]+') THEN try_cast(average_volume AS BIGINT) END
           AS average_volume,
         CASE WHEN regexp_full_match(market_cap_1k, '[0-9]+')
                   AND try_cast(market_cap_1k AS HUGEINT) * 1000 <= 9223372036854775807
              THEN CAST(try_cast(market_cap_1k AS HUGEINT) * 1000 AS BIGINT) END AS market_cap,
         received_at
  FROM quote_feed),
ok AS (SELECT * FROM v WHERE symbol <> '' AND average_volume IS NOT NULL AND market_cap IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY (average_volume <> 0) DESC,
        CASE WHEN average_volume <> 0 THEN received_at END ASC,
        CASE WHEN average_volume <> 0 THEN quote_id END ASC,
        received_at DESC, quote_id DESC) AS rk FROM ok)
SELECT symbol, average_volume, market_cap, quote_id, received_at FROM r WHERE rk = 1
"""
