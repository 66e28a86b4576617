"""Extract jobs over fetched filing pages: grid rows, field specs, records and typed transactions.

The end-to-end job (``filings_to_transactions``) parses each candidate page
once, makes its record in the same step, and picks one attempt per wanted URL.
Only records are shuffled, never grids.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insiderscan.functions.text import ascii_only
from insiderscan.operators import fields as FS
from insiderscan.operators import manifest as M
from insiderscan.operators import pages as P
from insiderscan.operators import records as R
from insiderscan.operators.joins import keyed_join, materialize, probable_matches
from insiderscan.schemas import EXTRACTED_COLUMNS
from insiderscan.sources.tables import read_table

# Base of relative filing links on listing pages.
FILINGS_BASE_URL = "https://filings.example"

# The filing field spec: page URL, form constant, symbol by label, published date element.
FILING_FIELDS = (
    FS.Field("url", "url"),
    FS.Field("form", "fixed", value="4"),
    FS.Field("symbol", "lookup", value=R.SYMBOL_LABEL),
    FS.Field("published", "html", tag="abbr", attr="class", attr_value="published"),
)

# Extracts every filing record needs, gathered in one parse.
RECORD_EXTRACTS = (
    P.FILING_MARKER,
    P.Select("published", "abbr", "class", "published"),
    P.Grid("grid"),
)


def _filing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "filing_pages")


def select_by_attr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published-date elements of every filing page, unstripped, in document order."""
    return P.select_by_attr(_filing_pages(spark, data_dir), "abbr", "class", "published")


def select_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells whose sole text mentions owned shares."""
    return P.select_by_text(_filing_pages(spark, data_dir), "div", "Owned Following", "class", "divTd")


def label_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label/value grid of every filing page, one row per grid row."""
    return P.label_value_rows(_filing_pages(spark, data_dir))


def ascii_only_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting-owner names from filing grids with every non-ASCII character deleted."""
    rows = label_value_rows(spark, data_dir)
    return (rows.where((F.col("label") == "Reporting Owner Name") & F.col("value").isNotNull())
            .select("page_id", "pos", ascii_only("value").alias("ascii_value")))


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filing field spec evaluated on every fetched page, unready attempts included."""
    return FS.extract_fields(_filing_pages(spark, data_dir), FILING_FIELDS, keep=("page_id", "url")).select(
        "page_id", "url", "form", "symbol", "published")


def carry_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid rows tagged with the section heading in force."""
    return R.carry_section(label_value_rows(spark, data_dir)).select("page_id", "pos", "label", "value", "section")


def resolve_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective grid keys; footnote markers dropped, pages led by a bare ``Value`` rejected."""
    resolved = R.resolve_labels(label_value_rows(spark, data_dir))
    return (resolved.where(~F.col("page_rejected"))
            .select("page_id", "pos", F.col("key_label").alias("key"), "value"))


def collect_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per filing page, each label's values in grid order."""
    return R.collect_by_label(label_value_rows(spark, data_dir))


def scanned_filings(pages: DataFrame) -> DataFrame:
    """One parse per filing page: readiness, published texts and the grid."""
    return P.scan_pages(pages, RECORD_EXTRACTS)


def filing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per filing page: url, published, symbol and the four transaction lists."""
    return R.filing_records(scanned_filings(_filing_pages(spark, data_dir))).drop("fault")


def explode_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filing records as one row per transaction position."""
    return R.explode_aligned(filing_records(spark, data_dir))


def split_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Section-tagged share counts split into security type and share count."""
    return R.split_tagged(filing_records(spark, data_dir))


def project_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploded filing fields typed into the stored transaction columns."""
    return R.project_transactions(explode_aligned(spark, data_dir))


def _manifest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "manifest_lines")


def wanted_scans(pages: DataFrame, wanted: DataFrame, extracts, parsed: Accumulator | None = None,
                 reduce: Callable[[DataFrame], DataFrame] = lambda scanned: scanned) -> DataFrame:
    """Parsed pages of the wanted URLs.

    A filter of fixed size drops nearly all other pages where they are read, so they are never parsed, and no HTML is
    shuffled. The exact join comes after the parse and after ``reduce``, a step on the pages of single URLs that makes their
    rows few and small. ``parsed`` counts the pages that were parsed.
    """
    scanned = reduce(P.scan_pages(probable_matches(pages, wanted, "url"), extracts, parsed=parsed))
    return keyed_join(scanned, wanted.select("url").distinct(), on=["url"], how="left_semi", large=True)


def _ready_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    wanted = M.wanted_urls(_manifest_lines(spark, data_dir))
    return M.ready_pages(wanted, P.scan_pages(probable_matches(_filing_pages(spark, data_dir), wanted, "url"), [P.FILING_MARKER]))


def ready_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wanted filing URL: the chosen attempt's page id and whether it is ready."""
    return _ready_pages(spark, data_dir).select("url", "page_id", "ready")


def refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wanted filing URLs with no page (absent) or only unready attempts, for the next crawl."""
    return M.refetch_list(_ready_pages(spark, data_dir))


@dataclass
class Extraction:
    """Outputs of the extract job: the wanted URLs, the transactions, and what needs attention (URLs to fetch
    again, filings whose grid could not be read). ``records`` has one row for each wanted URL that was fetched."""
    wanted: DataFrame
    transactions: DataFrame
    refetch: DataFrame
    rejected_records: DataFrame
    records: DataFrame


def extract_filings(manifest_lines: DataFrame, pages: DataFrame, proc_date: str = "all", materialize_records: bool = False,
                    parsed: Accumulator | None = None) -> Extraction:
    """Extract the filings that manifest lines name for ``proc_date``, a date as text or ``'all'``."""
    entries = M.filter_proc_date(M.well_formed(M.parse_manifest(manifest_lines)), proc_date)
    return extract_wanted(entries.groupBy("url").agg(F.min("line_id").alias("seq")), pages, materialize_records, parsed)


def extract_wanted(wanted: DataFrame, pages: DataFrame, materialize_records: bool = False,
                   parsed: Accumulator | None = None) -> Extraction:
    """Wanted URLs (``url``, and ``seq`` for their order) plus fetched pages -> one typed row per reported transaction.

    Each URL is read from its first ready attempt (else its last attempt, parsed anyway); rows are keyed by
    ``(url, txn_pos)``. When several outputs are consumed (rows, rejections, refetch list), set
    ``materialize_records`` so the parse is not repeated for each.
    """
    def choose(scanned: DataFrame) -> DataFrame:
        # This leaves the records sorted by URL, so the join that follows needn't hold them in memory to sort them again.
        return M.choose_attempt(R.filing_records(scanned, key="url", page_columns=("ready", *P.PAGE_KEEP)))

    records = wanted_scans(pages, wanted, RECORD_EXTRACTS, parsed, choose).drop("attempt", "fetched_at")
    if materialize_records:
        records = materialize(records)
    rows = R.project_transactions(R.explode_aligned(records, keys=("url", "page_id")), keys=("page_id",))
    refetch = M.refetch_list(
        keyed_join(wanted.select("url"), records.select("url", "page_id", "ready", "attempts"), ["url"], "left", large=True)
        .select("url", "page_id", F.coalesce("ready", F.lit(False)).alias("ready"),
                F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts")))
    return Extraction(
        wanted=wanted,
        transactions=keyed_join(rows, wanted, ["url"], large=True).select(*EXTRACTED_COLUMNS, "page_id", "seq"),
        refetch=refetch,
        rejected_records=records.where(F.col("fault").isNotNull()).select("url", "page_id", F.col("fault").alias("reason")),
        records=records,
    )


def filings_to_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract job over every manifest date: one typed row per (url, txn_pos)."""
    ext = extract_filings(_manifest_lines(spark, data_dir), _filing_pages(spark, data_dir), "all")
    return ext.transactions.select(*EXTRACTED_COLUMNS)


def filing_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wanted filings whose chosen page could not be read into transactions, with the page and the reason."""
    return extract_filings(_manifest_lines(spark, data_dir), _filing_pages(spark, data_dir)).rejected_records


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each manifest date's filings got: listed, fetched, readable, extracted and stored."""
    lines = _manifest_lines(spark, data_dir)
    entries = M.well_formed(M.parse_manifest(lines)).select("date", "url").distinct()
    records = extract_filings(lines, _filing_pages(spark, data_dir)).records
    unread = F.col("fault").isin(R.UNREADABLE)
    states = records.select(
        "url", F.when(~F.col("ready"), "unready").when(unread, "rejected").otherwise("extracted").alias("state"),
        F.greatest(F.lit(1), F.size("shares")).alias("rows"))
    stored = read_table(spark, data_dir, "insider_txns", ["url"]).distinct().withColumn("stored", F.lit(True))
    state = F.coalesce("state", F.lit("absent"))
    return (entries.join(states.hint("merge"), "url", "left").join(stored.hint("merge"), "url", "left").groupBy("date")
            .agg(F.count("*").alias("listed"),
                 *[F.count_if(state == s).alias(s) for s in ("absent", "unready", "rejected", "extracted")],
                 F.coalesce(F.sum(F.when(state == "extracted", F.col("rows"))), F.lit(0)).alias("transactions"),
                 F.count("stored").alias("stored")))
