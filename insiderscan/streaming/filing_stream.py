"""Extract transactions from filing pages as fetched pages stream in.

Per filing URL only its first ready attempt counts, whatever order attempts arrive in. The best attempt so far is
stream state: each page is parsed once, when it arrives, and a micro-batch passes on only the URLs for which it brought a
better attempt. The result table takes, per URL, the rows of its best logged attempt.

The state holds one parsed grid per URL. For many URLs, keep it on disk with Spark's RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from insiderscan.operators import pages as P
from insiderscan.operators import records as R
from insiderscan.operators.joins import materialize
from insiderscan.schemas import PAGE_SCHEMA, SHARES_TYPE
from insiderscan.session import new_output_path
from insiderscan.streaming.logs import first_per_key, read_log, table_stream, write_batch

RECORD_EXTRACTS = (
    P.FILING_MARKER,
    P.Select("published", "abbr", "class", "published"),
    P.Grid("grid"),
)

CHOICE_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
])

ROW_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("txn_pos", T.IntegerType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("number_of_shares", SHARES_TYPE),
    T.StructField("acquired_or_disposed", T.StringType()),
    T.StructField("transaction_share_price", SHARES_TYPE),
    T.StructField("shares_owned_following_transaction", SHARES_TYPE),
    T.StructField("common_stock_or_derivative", T.StringType()),
])


def start_filing_extract(pages: DataFrame, base: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run the streaming extract; logs ``choices``, ``rows`` and ``quarantine`` under ``base``."""
    scanned = P.scan_pages(pages, RECORD_EXTRACTS).where("ready")
    best = first_per_key(scanned, "url", F.struct("attempt", "fetched_at", "page_id"),
                         *[F.col(c) for c in ("page_id", "attempt", "fetched_at", "published", "grid")])

    def process(batch: DataFrame, batch_id: int) -> None:
        # One parse per batch: the records feed three writes, so they are materialised once.
        records = materialize(R.filing_records(batch, key="url", page_columns=CHOICE_SCHEMA.names))
        rows = R.project_transactions(R.explode_aligned(records, keys=("url", "page_id")), keys=("page_id",))
        write_batch(records.select(*CHOICE_SCHEMA.names), f"{base}/choices", batch_id)
        write_batch(rows.select(*ROW_SCHEMA.names), f"{base}/rows", batch_id)
        rejected = records.where(F.col("fault").isNotNull()).select("url", "page_id", F.col("fault").alias("reason"))
        write_batch(rejected, f"{base}/quarantine", batch_id)

    writer = best.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def extracted_table(spark: SparkSession, base: str) -> DataFrame:
    """Rows of each URL's best logged attempt."""
    choices = read_log(spark, f"{base}/choices", CHOICE_SCHEMA)
    w = Window.partitionBy("url").orderBy("attempt", "fetched_at", "page_id")
    best = choices.withColumn("_rk", F.row_number().over(w)).where("_rk = 1").select("url", "page_id")
    rows = read_log(spark, f"{base}/rows", ROW_SCHEMA).drop("batch_id")
    return rows.join(best.hint("merge"), ["url", "page_id"], "left_semi")


def stream_filing_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the filing page table through the extractor and return the extracted rows."""
    base = new_output_path(spark, "filing-stream")
    query = start_filing_extract(table_stream(spark, data_dir, "filing_pages", PAGE_SCHEMA), base,
                                 f"{base}/_checkpoint")
    query.awaitTermination()
    query.stop()
    return extracted_table(spark, base).select(*ROW_SCHEMA.names)
