"""The stored transaction table as a ledger: arrival order, id assignment, duplicates and guarded appends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insiderscan.operators.joins import keyed_join, materialize, probable_matches
from insiderscan.schemas import TXN_COLUMNS
from insiderscan.sources import versions


def sequence_numbers(df: DataFrame, order: Sequence[str], name: str = "seq", start: int = 1,
                     partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` without a single-partition window.

    Rows are range-partitioned and sorted on ``order`` and written to the
    shared checkpoint folder, so partitions are fixed; each partition's row
    count (one number per partition) gives its offset, and a row's number is
    its partition offset plus its index within the partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = materialize(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                          .withColumn("_pid", F.spark_partition_id())
                          .withColumn("_mid", F.monotonically_increasing_id()))
    counts = dict(ordered.groupBy("_pid").count().collect())
    offsets, running = [], start
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    if not offsets:
        return ordered.withColumn(name, F.lit(None).cast("bigint")).drop("_pid", "_mid")
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_pid") + 1)
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return ordered.withColumn(name, offset + within).drop("_pid", "_mid")


def in_arrival_order(txns: DataFrame) -> DataFrame:
    """Stored rows with ``arrival_rank`` 1..N by ascending id, returned in that order."""
    ranked = sequence_numbers(txns.select("id", "date"), ["id"], name="arrival_rank")
    return ranked.select("id", "arrival_rank", "date").orderBy("id")


def dedup_stored_transactions(txns: DataFrame, key: Sequence[str] = ("url", "txn_pos")) -> DataFrame:
    """One row per key: the earliest-arrived copy (smallest id) unchanged, plus ``copies``."""
    cols = [c for c in txns.columns]
    return (txns.groupBy(*key)
            .agg(F.min_by(F.struct(*cols), F.col("id")).alias("_row"), F.count(F.lit(1)).alias("copies"))
            .select(*[F.col(f"_row.{c}").alias(c) for c in cols], "copies"))


def conflicting_batches(new: DataFrame, existing_keys: DataFrame, key: Sequence[str] = ("url", "txn_pos"),
                        batch_key: Sequence[str] = ("url",)) -> DataFrame:
    """Batches of ``new`` with a key already present in ``existing_keys`` or repeated within the batch.

    A filter of fixed size drops nearly all other existing keys where they are
    read, so that only those near the new ones are shuffled.
    """
    key, batch_key = list(key), list(batch_key)
    new_keys = new.select(*key).dropDuplicates()
    near = probable_matches(existing_keys.select(*key), new_keys, key[0])
    clash = keyed_join(near, new_keys, on=key, how="left_semi", large=True)
    repeated = new.groupBy(*key).count().where(F.col("count") > 1)
    return (clash.select(*batch_key).withColumn("reason", F.lit("existing_key"))
            .unionByName(repeated.select(*batch_key).withColumn("reason", F.lit("repeated_key")))
            .groupBy(*batch_key).agg(F.min("reason").alias("reason")))


def reject_conflicts(new: DataFrame, existing_keys: DataFrame, key: Sequence[str] = ("url", "txn_pos"),
                     batch_key: Sequence[str] = ("url",)) -> tuple[DataFrame, DataFrame]:
    """Split ``new`` into accepted rows and rejected batches (with the reason).

    A batch (one filing) is rejected whole when any of its keys exists already
    or repeats inside it; accepted and rejected rows add up to ``new``.
    """
    bad = materialize(conflicting_batches(new, existing_keys, key, batch_key), small=True)
    accepted = keyed_join(new, bad.select(*batch_key), on=list(batch_key), how="left_anti", large=True)
    return accepted, bad


# Folders that the index of stored keys is split into, by a hash of the filing's URL.
KEY_BUCKETS = 128


def _bucket(url: str = "url"):
    return F.pmod(F.xxhash64(url), F.lit(KEY_BUCKETS)).cast("int").alias("bucket")


def stored_keys_near(new: DataFrame, stored: DataFrame, index: str) -> DataFrame:
    """Keys of ``stored`` that may clash with ``new``, read from only those buckets of an index that hold its filings.

    The index lies in the folder ``index``, one for each largest id of ``stored``, and is written when it is first
    asked for. So a stored table that hasn't grown is scanned once, however many batches come.
    """
    spark = new.sparkSession
    path = f"{index}/upto-{max_id(stored)}"
    version = versions.newest_version(spark, path)
    if version is None:
        keys = stored.select("url", "txn_pos", _bucket())
        version = versions.add_version(keys.repartition("bucket"), path, partition_by=["bucket"])
    touched = [row.bucket for row in new.select(_bucket()).distinct().collect()]
    return (spark.read.schema("url string, txn_pos int, bucket int").parquet(versions.version_folder(path, version))
            .where(F.col("bucket").isin(touched)).select("url", "txn_pos"))


def mark_conflicts(new: DataFrame, existing_keys: DataFrame, key: Sequence[str] = ("url", "txn_pos"),
                   batch_key: Sequence[str] = ("url",)) -> DataFrame:
    """``new`` with ``accepted``: false for every row of a rejected batch."""
    bad = materialize(conflicting_batches(new, existing_keys, key, batch_key), small=True).select(
        *batch_key, F.lit(True).alias("_bad"))
    marked = keyed_join(new, bad, on=list(batch_key), how="left", large=True)
    return marked.withColumn("accepted", F.col("_bad").isNull()).drop("_bad")


def assign_ids(rows: DataFrame, after: int, order: Sequence[str]) -> DataFrame:
    """Give ``rows`` new ids ``after+1, after+2, ...`` in ``order`` (arrival order)."""
    return sequence_numbers(rows, order, name="id", start=after + 1)


def max_id(table: DataFrame) -> int:
    """Largest id of a stored table (0 when empty)."""
    value = table.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def as_stored(rows: DataFrame) -> DataFrame:
    """Extracted rows in the stored layout, not yet enriched (cap and volume 0)."""
    return rows.select(*[
        F.lit(0).cast("bigint").alias(c) if c in ("market_cap", "average_volume") else F.col(c)
        for c in TXN_COLUMNS])
