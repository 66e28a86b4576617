"""Batch-partitioned log tables written by ``foreachBatch`` sinks, and file-stream sources."""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from insiderscan.sources.tables import empty_table


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                 max_files: int | None = None) -> DataFrame:
    """Stream table ``name`` (``<name>.parquet`` under ``data_dir``), a single file or a folder of them."""
    # As a pattern, the path may also be a single file; a plain path must be a folder.
    return folder_stream(spark, f"{data_dir.rstrip('/')}/{name}[.]parquet", schema, max_files)


def folder_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Stream every Parquet file arriving in ``path``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as a new write of the log partition ``batch_id=<id>``.

    Nothing is replaced: a micro-batch replayed after a stop writes a further
    ``write_id=<n>`` folder, and readers keep only the latest write of each
    batch. A write that failed before its commit leaves no data files behind.
    """
    df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/batch_id={batch_id}/write_id={time.time_ns()}")


def read_log(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All logged rows with their ``batch_id``, from the latest write of each batch
    (only batches before ``before`` when given). A log that has no batch yet reads as empty."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType()),
                                               T.StructField("write_id", T.LongType())])
    try:
        df = spark.read.schema(full).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_table(spark, full).drop("write_id")
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    latest = df.groupBy("batch_id").agg(F.max("write_id").alias("write_id"))
    return df.join(latest, ["batch_id", "write_id"], "left_semi").drop("write_id")


def first_per_key(stream: DataFrame, key: str, order: Column, *kept: Column) -> DataFrame:
    """Per ``key`` the row that comes first in ``order``, of all rows streamed so far, for output in update mode.

    A streaming aggregation keeps that row as state. Spark would emit each key that a micro-batch touches; of those
    only the ones remain whose first row came in with this micro-batch. ``kept`` are the columns to keep beside ``key``.
    """
    # All rows of a micro-batch have its time, which a replay after a stop repeats.
    timed = stream.select(key, order.alias("_order"), F.struct(*kept).alias("_row"), F.current_timestamp().alias("_came"))
    first = timed.groupBy(key).agg(F.min_by(F.struct("_row", "_came"), "_order").alias("_first"), F.max("_came").alias("_now"))
    return first.where("_first._came = _now").select(key, "_first._row.*")
