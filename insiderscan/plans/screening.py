"""Screening jobs: candidates, counts, the cluster screen and its signal keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insiderscan.operators import screen as S
from insiderscan.operators.joins import materialize, keyed_join
from insiderscan.sources import sinks
from insiderscan.sources.tables import read_table


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "insider_txns")


def _seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "screened_txns")


def enriched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The screen's source scan: rows with market data and a non-blank symbol."""
    return S.enriched_rows(_txns(spark, data_dir))


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows not already written by an earlier screen (all columns, NULL equals NULL)."""
    return S.new_rows(S.enriched_rows(_txns(spark, data_dir)), _seen(spark, data_dir))


def drop_null_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and codes of stored rows whose acquired-or-disposed code is set (blank kept)."""
    return S.drop_null_code(read_table(spark, data_dir, "insider_txns", ["id", "acquired_or_disposed"]))


def same_side_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate, the rows sharing its date, symbol and code."""
    return S.same_side_count(S.candidates(_txns(spark, data_dir))).select("id", "n")


def acquisition_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate, the day's A and D counts for its symbol and the 5-place ratio."""
    return S.acquisition_ratio(S.candidates(_txns(spark, data_dir))).select("id", "a", "d", "ratio")


def liquidity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids, caps and volumes of stored rows in liquid, large stocks."""
    txns = read_table(spark, data_dir, "insider_txns", ["id", "market_cap", "average_volume"])
    return S.liquidity_filter(txns)


def cluster_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates in mostly-acquisition groups of at least two, before the liquidity test."""
    return S.cluster_filter(S.candidates(_txns(spark, data_dir)))


def screen_cluster_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship screen: new, enriched rows in same-day acquisition clusters of liquid, large stocks."""
    return S.screen_cluster_buys(_txns(spark, data_dir), seen=_seen(spark, data_dir))


def screen_full_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The screen over every stored row, ignoring earlier output."""
    return S.screen_cluster_buys(_txns(spark, data_dir))


def screen_acquisitions_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full screen emitting only acquisition rows (counts still include every code)."""
    return S.screen_cluster_buys(_txns(spark, data_dir), acquisitions_only=True)


def cluster_signal_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal keys of the rows the flagship screen keeps."""
    return S.signal_keys(screen_cluster_buys(spark, data_dir))


def cluster_share_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, filings and share totals per signal key of the full screen."""
    return S.cluster_share_totals(screen_full_recompute(spark, data_dir))


def group_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and sums of the screened table per signal key."""
    return S.group_sums(_seen(spark, data_dir))


def signal_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct signal keys of the screened table."""
    return S.signal_keys(_seen(spark, data_dir))


@dataclass
class ScreenRun:
    """Outcome of one screening run: what was kept and what each append wrote."""
    kept: DataFrame
    signals: DataFrame
    screened_written: int
    signals_written: int


def _guarded_append(batch: DataFrame, path: str, key: list[str] | None) -> int:
    """Append ``batch`` to the table at ``path``; when ``key`` is given and any batch key already
    exists there (or repeats in the batch), the whole batch is dropped and 0 rows are written."""
    spark = batch.sparkSession
    if key:
        try:
            existing = spark.read.parquet(path).select(*key)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            existing = None
        clash = batch.groupBy(*key).count().where(F.col("count") > 1).limit(1).count() > 0
        if not clash and existing is not None:
            found = keyed_join(existing, batch.select(*key).distinct(), on=key, how="left_semi")
            clash = found.limit(1).count() > 0
        if clash:
            return 0
    return sinks.append_table(batch, path).rows_written


def run_screen(txns: DataFrame, screened_path: str, signals_path: str,
               screened_key: list[str] | None = None, signal_key: list[str] | None = None,
               earlier: DataFrame | None = None, **thresholds) -> ScreenRun:
    """Screen ``txns`` against the screened table at ``screened_path`` and append the results.

    The kept rows are written out before either append, because the screen
    reads the table it appends to. The screened rows and the signal keys are
    appended independently; with a key, a conflicting batch is dropped whole
    and only that append writes nothing. ``earlier`` holds screened rows that are
    kept elsewhere.
    """
    spark = txns.sparkSession
    seen = earlier
    try:
        here = spark.read.parquet(screened_path)
        seen = here if earlier is None else earlier.unionByName(here)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    kept = materialize(S.screen_cluster_buys(txns, seen=seen, **thresholds), "screen-output")
    signals = S.signal_keys(kept)
    written = _guarded_append(kept, screened_path, screened_key)
    signal_rows = _guarded_append(signals, signals_path, signal_key)
    return ScreenRun(kept, signals, written, signal_rows)
