"""Load jobs: filings that the manifest names become stored transactions, each once.

A load appends its transactions, files the manifest lines that it used up and reports what came of each filing. All of
that becomes visible in one step, so a load that stopped at any point, or ran twice, leaves nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insiderscan.functions.text import normalize_symbol
from insiderscan.operators import ledger as L
from insiderscan.operators import manifest as M
from insiderscan.operators import records as R
from insiderscan.operators.joins import keyed_join, materialize
from insiderscan.plans.extraction import Extraction, extract_filings, extract_wanted
from insiderscan.schemas import ARCHIVE_SCHEMA, EXTRACTED_COLUMNS, TXN_COLUMNS, TXN_SCHEMA
from insiderscan.session import new_output_path
from insiderscan.sources.loads import LoadStore
from insiderscan.sources.sinks import write_snapshot
from insiderscan.sources.tables import read_table

# Run date under which used manifest lines are archived.
RUN_DATE = "2023-12-29"
# The date that the scheduled load takes.
PROC_DATE = "2023-12-15"


@dataclass
class LoadReport:
    """What one load did: the appended rows in the stored layout, the ``outcomes`` of all filings it was asked for, the
    manifest lines it could not read, and how many pages it parsed."""
    appended: DataFrame
    outcomes: DataFrame
    malformed_lines: DataFrame
    pages_parsed: int


def filing_outcomes(found: Extraction, conflicts: DataFrame) -> DataFrame:
    """What came of each wanted filing: ``url, page_id, outcome, reason, transactions``.

    The outcome is ``absent`` (no page), ``rejected`` (its page could not be read), ``conflict`` (some of its
    transactions are stored already) or ``loaded``; a filing loaded from an unready page has that as its reason.
    """
    records = found.records.select("url", "page_id", "ready", F.col("fault").isin(R.UNREADABLE).alias("unread"), "fault",
                                   F.greatest(F.lit(1), F.size("shares")).cast("bigint").alias("rows"))
    outcome = (F.when(F.col("page_id").isNull(), "absent").when(F.col("unread"), "rejected")
               .when(F.col("reason").isNotNull(), "conflict").otherwise("loaded"))
    return (found.wanted.select("url").join(records.hint("merge"), "url", "left")
            .join(conflicts.select("url", "reason").hint("merge"), "url", "left")
            .select("url", "page_id", outcome.alias("outcome"),
                    F.when(F.col("unread"), F.col("fault")).otherwise(F.coalesce("reason", F.when(~F.col("ready"), "unready"))).alias("reason"),
                    F.when(outcome == "loaded", F.col("rows")).otherwise(0).alias("transactions")))


def load_filings(manifest_lines: DataFrame, pages: DataFrame, stored: DataFrame, store: LoadStore, proc_date: str = "all",
                 run_date: str = RUN_DATE) -> LoadReport:
    """Load the filings that unused manifest lines name for ``proc_date`` (a date as text, or ``'all'``).

    The stored transactions are ``stored`` plus what earlier loads of ``store`` appended. A filing with a key among
    them is rejected whole; others get new ids after the largest. The load uses up all lines, those for other
    dates too: they are archived under ``run_date``, and later loads skip them. Only pages of the asked filings are parsed.
    """
    used = store.read("archive", ARCHIVE_SCHEMA).select("file_name", "line_no")
    lines = manifest_lines.join(used.hint("merge"), ["file_name", "line_no"], "left_anti")
    parsed = manifest_lines.sparkSession.sparkContext.accumulator(0)
    found = extract_filings(lines, pages, proc_date, materialize_records=True, parsed=parsed)
    earlier = store.read("transactions", TXN_SCHEMA)
    keys = L.stored_keys_near(found.transactions, stored, f"{store.path}/stored-keys").unionByName(earlier.select("url", "txn_pos"))
    accepted, conflicts = L.reject_conflicts(found.transactions, keys)
    rows = L.assign_ids(accepted, max(L.max_id(stored), L.max_id(earlier)), ["seq", "txn_pos"])
    malformed = M.parse_manifest(lines).where("error is not null").select("line_id", "file_name", "line_no", "line", "error")
    written = store.add({
        "transactions": L.as_stored(rows),
        "outcomes": filing_outcomes(found, conflicts),
        "malformed": malformed,
        "archive": lines.select(F.lit(run_date).alias("run_date"), "file_name", "line_no", "line"),
    })
    return LoadReport(written["transactions"], written["outcomes"], written["malformed"], parsed.value)


def _load(spark: SparkSession, data_dir: str, proc_date: str) -> LoadReport:
    manifest_lines, pages, stored = (read_table(spark, data_dir, t) for t in ("manifest_lines", "filing_pages", "insider_txns"))
    return load_filings(manifest_lines, pages, stored, LoadStore(spark, new_output_path(spark, "loads")), proc_date)


def append_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch load of every manifest date into a new store; returns the appended rows."""
    return _load(spark, data_dir, "all").appended.select(*EXTRACTED_COLUMNS, "market_cap", "average_volume")


def load_processing_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled load of one date into a new store; what came of each of its filings."""
    return _load(spark, data_dir, PROC_DATE).outcomes.select("url", "page_id", "outcome", "transactions")


def reload_filings(stored: DataFrame, pages: DataFrame) -> DataFrame:
    """The stored table with each filing that was fetched again replaced by what its page says now; adds ``reloaded``.

    Only a first ready attempt that can be read replaces anything. Its rows keep the id, market cap and volume of the old
    row at the same place, of several the first stored, if both name the same symbol. Rows at a place that the filing
    didn't have before get ids after the largest, and without market data they wait for it like any new transaction. A second run
    over the result changes nothing.
    """
    wanted = stored.groupBy("url").agg(F.min("id").alias("seq"))
    found = extract_wanted(wanted, pages, materialize_records=True)
    fresh = found.transactions.join(found.records.where("ready").select("url"), "url", "left_semi")
    place = ["url", "txn_pos"]
    old = (keyed_join(stored, fresh.select("url").distinct(), on=["url"], how="left_semi").groupBy(*place)
           .agg(F.min_by(F.struct("id", "symbol", "market_cap", "average_volume"), "id").alias("old")))
    same = F.coalesce(normalize_symbol("symbol") == normalize_symbol("old.symbol"), F.lit(False))
    merged = materialize(fresh.join(old, place, "left").select(
        *EXTRACTED_COLUMNS, "seq", F.col("old.id").alias("id"),
        *[F.when(same, F.col(f"old.{c}")).otherwise(0).cast("bigint").alias(c) for c in ("market_cap", "average_volume")]), "reloaded")
    added = L.assign_ids(merged.where("id is null").drop("id"), L.max_id(stored), ["seq", "txn_pos"])
    kept = keyed_join(stored, merged.select("url").distinct(), on=["url"], how="left_anti")
    rows = merged.where("id is not null").unionByName(added).select(*TXN_COLUMNS, F.lit(True).alias("reloaded"))
    return kept.select(*TXN_COLUMNS, F.lit(False).alias("reloaded")).unionByName(rows)


def reload_stored_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corrected stored table as a new snapshot and return it without ids."""
    corrected = reload_filings(read_table(spark, data_dir, "insider_txns"), read_table(spark, data_dir, "filing_pages"))
    return write_snapshot(corrected, "txns-reloaded").select(*EXTRACTED_COLUMNS, "market_cap", "average_volume", "reloaded")
