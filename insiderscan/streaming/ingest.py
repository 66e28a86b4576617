"""Streaming ingest: newly arrived manifest files become appended stored transactions.

The URLs seen so far are keyed stream state, so each filing is taken once and a micro-batch never reads what earlier
ones wrote. Three more things keep its work to its own filings: only their pages are parsed, only their buckets of the
index of stored keys are read, and each micro-batch has a range of ids of its own. Filings whose page is not there
yet are handed on from one micro-batch to the next until it is.

A micro-batch replayed after a stop writes its rows again as a new write, and readers keep the latest
write of each batch: nothing is appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from insiderscan.operators import ledger as L
from insiderscan.operators import manifest as M
from insiderscan.operators.joins import materialize
from insiderscan.plans.extraction import extract_wanted
from insiderscan.schemas import EXTRACTED_COLUMNS, TXN_SCHEMA
from insiderscan.sources import versions
from insiderscan.sources.tables import empty_table
from insiderscan.streaming.logs import read_log, write_batch

REJECTED_COLUMNS = ["url", "reason"]
UNREADABLE_SCHEMA = "url string, page_id bigint, reason string"
# Ids that one micro-batch may give out.
IDS_PER_BATCH = 1 << 40


def start_ingest(lines: DataFrame, pages: DataFrame, stored: DataFrame, base: str, checkpoint: str,
                 run_date: str, available_now: bool = True) -> StreamingQuery:
    """Consume manifest line files once each; appended rows go to ``<base>/appended``.

    A second stream archives the lines as they are, with ``error`` set on malformed ones. It follows the same files
    with its own checkpoint. The query returned is that of the filings.
    """
    spark = lines.sparkSession
    stored_max = L.max_id(stored)

    def triggered(stream: DataFrame, name: str):
        writer = stream.writeStream.option("checkpointLocation", f"{checkpoint.rstrip('/')}{name}")
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="20 minutes")

    def process(batch: DataFrame, batch_id: int) -> None:
        waiting = _waiting(spark, base, batch_id - 1)
        # Many steps use these filings, and each would go through the stream's state again.
        wanted = materialize(batch.select("url", F.col("line_id").alias("seq")).unionByName(waiting), "wanted")
        found = extract_wanted(wanted, pages, materialize_records=True)
        accepted, bad = L.reject_conflicts(found.transactions, L.stored_keys_near(found.transactions, stored, f"{base}/stored-keys"))
        rows = L.as_stored(L.assign_ids(accepted, stored_max + batch_id * IDS_PER_BATCH, ["seq", "txn_pos"]))
        write_batch(rows, f"{base}/appended", batch_id)
        write_batch(bad.select(*REJECTED_COLUMNS), f"{base}/rejected", batch_id)
        write_batch(found.refetch, f"{base}/refetch", batch_id)
        write_batch(found.rejected_records, f"{base}/unreadable", batch_id)
        versions.add_version(found.wanted.join(found.records.hint("merge"), "url", "left_anti"), f"{base}/waiting/{batch_id}")

    parsed = M.parse_manifest(lines)
    archive = triggered(parsed.select(F.lit(run_date).alias("run_date"), "line_id", "file_name", "line_no", "line", "error"), "-archive")
    archiving = archive.format("parquet").partitionBy("run_date").start(f"{base}/archive")
    filings = M.well_formed(parsed).select("url", "line_id").dropDuplicates(["url"])
    query = triggered(filings, "").foreachBatch(process).start()
    if available_now:
        archiving.awaitTermination()
    return query


def _waiting(spark: SparkSession, base: str, batch_id: int) -> DataFrame:
    """Filings whose page was not there in the micro-batch ``batch_id``."""
    path, schema = f"{base}/waiting/{batch_id}", T.StructType.fromDDL("url string, seq long")
    newest = versions.newest_version(spark, path)
    if newest is None:
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(versions.version_folder(path, newest))


def appended_rows(spark: SparkSession, base: str) -> DataFrame:
    """Everything the ingest appended so far, in the stored layout."""
    return read_log(spark, f"{base}/appended", TXN_SCHEMA).drop("batch_id")


def unreadable_filings(spark: SparkSession, base: str) -> DataFrame:
    """Filings that the ingest could not read, once each, with the page and the reason."""
    logged = read_log(spark, f"{base}/unreadable", T.StructType.fromDDL(UNREADABLE_SCHEMA))
    return logged.drop("batch_id").distinct()


def with_appended(stored: DataFrame, base: str) -> DataFrame:
    """The stored transaction table together with all rows that the ingest appended under ``base``."""
    return stored.unionByName(appended_rows(stored.sparkSession, base))


def appended_output(spark: SparkSession, base: str) -> DataFrame:
    """Appended rows without their ids, in the extracted-transaction layout."""
    return appended_rows(spark, base).select(*EXTRACTED_COLUMNS, "market_cap", "average_volume")
