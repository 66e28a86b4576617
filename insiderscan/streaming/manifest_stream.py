"""Streaming read of crawl manifests: parse, validate and deduplicate entries as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from insiderscan.functions.text import WHITESPACE_CHARS, strip_text
from insiderscan.operators.manifest import parse_manifest
from insiderscan.schemas import LINE_SCHEMA
from insiderscan.session import new_output_path
from insiderscan.streaming.logs import first_per_key, read_log, table_stream, write_batch

ENTRY_SCHEMA = T.StructType([
    T.StructField("entry", T.StringType()),
    T.StructField("first_line_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("error", T.StringType()),
])


def start_manifest_entries(lines: DataFrame, out_path: str, quarantine_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Emit each distinct stripped, non-blank line with its smallest line id; malformed ones also go to quarantine.

    The smallest line id per entry is stream state, so a micro-batch works on its own entries, however many came before.
    An entry that comes again is emitted again only if its line id is smaller, and the table then keeps that one.
    """
    entries = lines.select(strip_text("line").alias("entry"), "line_id").where("entry <> ''")
    first = first_per_key(entries, "entry", F.col("line_id"), F.col("line_id").alias("first_line_id"))
    emitted = parse_manifest(first, line="entry").select("entry", "first_line_id", "date", "url", "error")

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_path, batch_id)
        write_batch(batch.where(F.col("error").isNotNull()).select("entry", "first_line_id", "error"), quarantine_path, batch_id)

    writer = emitted.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def manifest_entries_table(spark: SparkSession, out_path: str) -> DataFrame:
    """The entries table: one row per entry, from its earliest emission."""
    log = read_log(spark, out_path, ENTRY_SCHEMA)
    return (log.groupBy("entry").agg(F.min_by(F.struct(*[c for c in ENTRY_SCHEMA.names if c != "entry"]),
                                               F.col("first_line_id")).alias("r"))
            .select("entry", "r.*"))


def stream_manifest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the manifest line table through the entry deduplicator and return the entries table."""
    base = new_output_path(spark, "manifest-entries")
    query = start_manifest_entries(table_stream(spark, data_dir, "manifest_lines", LINE_SCHEMA),
                                   f"{base}/entries", f"{base}/quarantine", f"{base}/_checkpoint")
    query.awaitTermination()
    query.stop()
    return manifest_entries_table(spark, f"{base}/entries")


# Reference SQL (DuckDB dialect) of the final entries table, used by the tests.
_WS = WHITESPACE_CHARS.replace("'", "''")
STREAM_MANIFEST_ENTRIES_SQL = f"""
WITH e AS (SELECT trim(line, '{_WS}') AS entry, line_id FROM manifest_lines WHERE trim(line, '{_WS}') <> ''),
g AS (SELECT entry, min(line_id) AS first_line_id FROM e GROUP BY entry),
p AS (SELECT entry, first_line_id, string_split(entry, '|') AS parts FROM g)
SELECT entry, first_line_id, CASE WHEN len(parts) = 2 THEN parts[1] END AS date,
       CASE WHEN len(parts) = 2 THEN parts[2] END AS url,
       CASE WHEN len(parts) <> 2 THEN 'malformed' END AS error
FROM p
"""
