"""End-to-end jobs: fetched pages to signals, the daily load and screen, and the replay of the screen over history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from insiderscan.functions import replay
from insiderscan.functions.replay import replay_batches
from insiderscan.operators import enrich as E
from insiderscan.operators import ledger as L
from insiderscan.operators import screen as S
from insiderscan.operators.joins import materialize
from insiderscan.plans.discovery import discover
from insiderscan.plans.enrichment import feed_quotes
from insiderscan.plans.extraction import extract_filings
from insiderscan.plans.loading import LoadReport, load_filings
from insiderscan.plans.quotes import page_quotes, pages_to_quotes_df
from insiderscan.plans.screening import ScreenRun, run_screen
from insiderscan.schemas import TXN_COLUMNS
from insiderscan.session import new_output_path
from insiderscan.sources import sinks
from insiderscan.sources.loads import LoadStore
from insiderscan.sources.tables import read_table

# The per-group replay runs in Python workers; it travels by value, so executors need no install.
cloudpickle.register_pickle_by_value(replay)


def pages_to_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing pages -> manifest, filing pages -> transactions, quote pages -> market data -> signals.

    Discovered entries join the stored manifest; new filings are appended
    after the stored table (clashing filings rejected whole); pending rows
    are back-filled from quote pages; the incremental screen runs against the
    earlier screened rows and its signal keys are returned.
    """
    manifest_lines = read_table(spark, data_dir, "manifest_lines")
    found = discover(read_table(spark, data_dir, "url_lines"), read_table(spark, data_dir, "listing_pages"))
    next_line = manifest_lines.agg(F.max("line_id")).first()[0] or 0
    discovered = found.entries.select(
        (F.lit(next_line + 1) + F.monotonically_increasing_id()).alias("line_id"),
        F.lit("discovered").alias("file_name"), F.col("row_pos").cast("bigint").alias("line_no"),
        F.concat(F.coalesce("date", F.lit("")), F.lit("|"), "url").alias("line"))
    discovered = materialize(discovered, "discovered")
    lines = manifest_lines.unionByName(discovered)
    stored = read_table(spark, data_dir, "insider_txns")
    ext = extract_filings(lines, read_table(spark, data_dir, "filing_pages"), "all", materialize_records=True)
    accepted, _rejected = L.reject_conflicts(ext.transactions, stored.select("url", "txn_pos"))
    additions = L.as_stored(L.assign_ids(accepted, L.max_id(stored), ["seq", "txn_pos"]))
    additions = sinks.write_snapshot(additions, "txns-additions")
    quotes = page_quotes(pages_to_quotes_df(read_table(spark, data_dir, "quote_pages")))
    enriched = materialize(E.backfill_quotes(stored.unionByName(additions), quotes), "enriched")
    kept = S.screen_cluster_buys(enriched, seen=read_table(spark, data_dir, "screened_txns"))
    return S.signal_keys(kept)


# ---------------------------------------------------------------------------
# Daily replay of the incremental screen


def arrival_days(txns: DataFrame, partitions: int | None = None) -> DataFrame:
    """``(id, arrival_day)``: the latest filing date among rows stored up to each id.

    Ids follow arrival, so the running maximum of ``date`` in id order is the
    day a row became visible. Computed without a single-partition window: rows
    are range-partitioned by id and materialised, each partition's maximum
    (one value per partition) gives the carry-in, and a window inside each
    partition finishes the running maximum.
    """
    spark = txns.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = materialize(txns.select("id", "date").repartitionByRange(n, "id")
                          .withColumn("_pid", F.spark_partition_id()))
    maxima = dict(ordered.groupBy("_pid").agg(F.max("date")).collect())
    carry, running = [], None
    for pid in range(max(maxima, default=-1) + 1):
        carry.append(running)
        m = maxima.get(pid)
        if m is not None and (running is None or m > running):
            running = m
    if not carry:
        return ordered.select("id", F.lit(None).cast("date").alias("arrival_day"))
    carry_in = F.element_at(F.array(*[F.lit(c).cast("date") for c in carry]), F.col("_pid") + 1)
    w = Window.partitionBy("_pid").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ordered.select("id", F.greatest(F.max("date").over(w), carry_in).alias("arrival_day"))


_EMIT_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("symbol", T.StringType()),
    T.StructField("acquired_or_disposed", T.StringType()), T.StructField("emit_day", T.DateType()),
])


def screen_replay(txns: DataFrame, seen: DataFrame | None = None, min_volume: int = S.MIN_VOLUME,
                  min_cap: int = S.MIN_CAP, min_ratio: float = S.MIN_RATIO,
                  min_count: int = S.MIN_COUNT, arrivals: DataFrame | None = None) -> DataFrame:
    """Rows the incremental screen emits when run once per arrival day, each day's output
    joining the seen rows of the next; adds ``replay_day``.

    ``arrivals`` gives the ``arrival_day`` of each ``id``; rows without one take no part. Where it is
    absent, arrival days are derived from the ids. Groups (date, symbol) evolve independently, so the sequential part runs on
    per-group counts by arrival day and code -- a handful of entries per group,
    however many rows the group holds -- in one ``mapInPandas`` pass, while rows
    are counted and matched back natively.
    """
    k = S.ratio_threshold(min_ratio)
    cand = S.candidates(txns, seen)
    # Ids are unique, so this join has no hot keys: a plain equi-join on id.
    cand = cand.join(arrival_days(txns) if arrivals is None else arrivals, "id")
    liquid = (F.col("average_volume") > min_volume) & (F.col("market_cap") > min_cap)
    cand = cand.withColumn("_liquid", liquid)
    counts = (cand.groupBy("date", "symbol", "acquired_or_disposed", "arrival_day")
              .agg(F.count(F.lit(1)).alias("rows"), F.count_if("_liquid").alias("liquid")))

    groups = counts.groupBy("date", "symbol").agg(F.collect_list(
        F.struct("acquired_or_disposed", "arrival_day", "rows", "liquid")).alias("entries"))

    def replay_all(batches):
        return replay_batches(batches, k, min_count)

    emits = groups.mapInPandas(replay_all, _EMIT_SCHEMA)
    w = Window.partitionBy("date", "symbol", "acquired_or_disposed").orderBy("emit_day")
    spans = emits.withColumn("_after", F.lag("emit_day").over(w))
    # The day range is part of the join, so a busy group's rows never meet all of its emissions in the output.
    rows, spans = cand.where("_liquid").alias("rows"), spans.alias("spans")
    same = [F.col(f"rows.{c}") == F.col(f"spans.{c}") for c in ("date", "symbol", "acquired_or_disposed")]
    within = (F.col("arrival_day") <= F.col("emit_day")) & (F.col("_after").isNull() | (F.col("arrival_day") > F.col("_after")))
    kept = rows.join(spans, same[0] & same[1] & same[2] & within).select("rows.*", "emit_day")
    return kept.select(*TXN_COLUMNS, F.col("emit_day").alias("replay_day"))


def screen_replay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily replay over the stored history, starting from the earlier screened rows."""
    return screen_replay(read_table(spark, data_dir, "insider_txns"), read_table(spark, data_dir, "screened_txns"))


def replay_signal_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal keys that the screen would have produced, run on every arrival day, each with its first day."""
    utc = F.to_date(F.to_utc_timestamp("arrived_at", F.current_timezone()))
    arrivals = (read_table(spark, data_dir, "txn_arrivals").where("arrived_at is not null")
                .groupBy("id").agg(F.min(utc).alias("arrival_day")))
    kept = screen_replay(read_table(spark, data_dir, "insider_txns"), read_table(spark, data_dir, "screened_txns"),
                         arrivals=arrivals)
    key = ["date", "symbol", "common_stock_or_derivative", "acquired_or_disposed"]
    return kept.dropna(subset=key).groupBy(*key).agg(F.min("replay_day").alias("first_day"))


# ---------------------------------------------------------------------------
# Daily load


@dataclass
class DailyRun:
    """Outcome of a daily run: the load, the back-filled table, and the screen."""
    load: LoadReport
    table: DataFrame
    screen: ScreenRun


def daily_run(manifest_lines: DataFrame, pages: DataFrame, stored: DataFrame, quotes: DataFrame,
              screened: DataFrame, store: LoadStore, base: str, proc_date: str = "all") -> DailyRun:
    """Load the new filings of ``proc_date``, back-fill market data, then screen old and loaded rows together.

    The load goes to ``store``, which remembers the manifest lines used up. The whole back-filled ``table``, the kept
    rows and the signal keys go to new folders under ``base``. A second run over the tables that the first one wrote
    parses no page, loads nothing and keeps nothing.
    """
    base = base.rstrip("/")
    load = load_filings(manifest_lines, pages, stored, store, proc_date)
    whole = stored.unionByName(load.appended)
    table = sinks.write_snapshot(E.backfill_quotes(whole, quotes).select(*TXN_COLUMNS), "txns-daily", path=f"{base}/table")
    return DailyRun(load, table, run_screen(table, f"{base}/screened", f"{base}/signals", earlier=screened))


def load_then_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily run over the folder's tables; the kept rows, and whether this run loaded them."""
    stored = read_table(spark, data_dir, "insider_txns")
    run = daily_run(read_table(spark, data_dir, "manifest_lines"), read_table(spark, data_dir, "filing_pages"), stored,
                    feed_quotes(spark, data_dir), read_table(spark, data_dir, "screened_txns"),
                    LoadStore(spark, new_output_path(spark, "loads")), new_output_path(spark, "daily"))
    return run.screen.kept.select(*[c for c in TXN_COLUMNS if c != "id"], (F.col("id") > L.max_id(stored)).alias("loaded"))
