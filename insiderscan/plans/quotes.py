"""Quote jobs over fetched quote pages: market data per page, per worklist URL, and back-fill."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insiderscan.functions.text import join_texts as join_texts_expr
from insiderscan.functions.text import normalize_symbol, plain_integer, scale_thousands
from insiderscan.operators import enrich as E
from insiderscan.operators import fields as FS
from insiderscan.operators import manifest as M
from insiderscan.operators import pages as P
from insiderscan.operators.joins import keyed_join
from insiderscan.schemas import TXN_COLUMNS
from insiderscan.sources.sinks import write_snapshot
from insiderscan.sources.tables import read_table

# The quote field spec: symbol inside "Name (SYMBOL)", average volume with commas,
# market cap as the sixth word of "Market cap in USD thousands N".
QUOTE_FIELDS = (
    FS.Field("symbol", "html", tag="div", attr="class", attr_value="symbol-name bc-show-for-landscape",
             delimiter="(", indexes=(1,), remove=("\\)",)),
    FS.Field("average_volume", "html", tag="span", attr="data-ng-class",
             attr_value="highlightValue('averageVolume')", remove=(",",)),
    FS.Field("market_cap", "html", tag="div", attr="class", attr_value="small-12 large-6 column",
             delimiter="space", indexes=(5,), remove=(",",)),
)
# Second preset: the symbol element is any div with the class token symbol-name.
LOOSE_SYMBOL_FIELDS = (replace(QUOTE_FIELDS[0], attr_value="symbol-name"),) + QUOTE_FIELDS[1:]

WORKLIST_FILES = "worklist/"


def pages_to_quotes_df(pages: DataFrame, fields=QUOTE_FIELDS) -> DataFrame:
    """Symbol, average volume and market cap (dollars) per quote page; pages whose volume or cap
    is not a whole number give no row."""
    raw = FS.extract_fields(pages, fields, keep=("page_id", "url", "fetched_at"))
    typed = raw.select("page_id", "url", "fetched_at", "symbol",
                       plain_integer("average_volume", signed=True).alias("average_volume"),
                       scale_thousands("market_cap").alias("market_cap"))
    return typed.where(F.col("average_volume").isNotNull() & F.col("market_cap").isNotNull())


def _quote_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_pages")


def pages_to_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market data of every fetched quote page (main symbol preset)."""
    return pages_to_quotes_df(_quote_pages(spark, data_dir))


def pages_to_quotes_loose_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market data of every fetched quote page, symbol from any div with the symbol-name class token."""
    return pages_to_quotes_df(_quote_pages(spark, data_dir), LOOSE_SYMBOL_FIELDS)


def page_quotes(quotes: DataFrame) -> DataFrame:
    """One quote per upper-cased symbol from page quotes: earliest non-zero by (fetched_at, page_id), else latest."""
    q = (quotes.where(normalize_symbol("symbol") != "")
         .select(normalize_symbol("symbol").alias("symbol"), "average_volume", "market_cap",
                 F.col("fetched_at").alias("seen_at"), F.col("page_id").alias("seen_seq")))
    return E.choose_quotes(q)


def enrich_from_quote_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-fill pending stored rows from fetched quote pages; written as a new snapshot."""
    quotes = page_quotes(pages_to_quotes(spark, data_dir))
    updated = E.backfill_quotes(read_table(spark, data_dir, "insider_txns"), quotes)
    return write_snapshot(updated.select(*TXN_COLUMNS), "txns-page-enriched")


def unfilled_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols whose stored rows still wait for market data after all fetched quote pages are used.

    Each comes with the rows it holds up and the reason: no page was fetched for it (absent), or none helps (unusable).
    """
    txns = read_table(spark, data_dir, "insider_txns", ["symbol", "date", "average_volume", "market_cap"])
    waiting = (E.pending_rows(E.backfill_quotes(txns, page_quotes(pages_to_quotes(spark, data_dir))))
               .groupBy(normalize_symbol("symbol").alias("symbol"))
               .agg(F.count("*").alias("pending"), F.min("date").alias("first_date"))
               .withColumn("url", F.concat(F.lit(E.QUOTE_URL_PREFIX), F.lower("symbol"))))
    fetched = _quote_pages(spark, data_dir).groupBy("url").agg(F.count("*").alias("pages"))
    return waiting.join(fetched, "url", "left").select(
        "symbol", "pending", "first_date", F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
        F.when(F.col("pages").isNull(), "absent").otherwise("unusable").alias("reason"))


def worklist_quotes(url_lines: DataFrame, pages: DataFrame, prefix: str = WORKLIST_FILES
                    ) -> tuple[DataFrame, DataFrame]:
    """Quotes of the pages fetched for the worklist URLs, and worklist URLs without a page."""
    worklist = M.url_list(url_lines.where(F.col("file_name").startswith(prefix))).select("url").distinct()
    quotes = keyed_join(pages_to_quotes_df(pages), worklist, on=["url"], how="left_semi").select("url", "page_id", "fetched_at", "symbol",
                                                "average_volume", "market_cap")
    missing = worklist.join(pages.select("url"), "url", "left_anti")
    return quotes, missing


def worklist_to_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market data of the quote pages fetched for the worklist URLs."""
    quotes, _missing = worklist_quotes(read_table(spark, data_dir, "url_lines"), _quote_pages(spark, data_dir))
    return quotes


def join_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stripped texts of every table cell of each quote page, newline-joined."""
    scanned = P.scan_pages(_quote_pages(spark, data_dir), [P.Select("cells", "td")], keep=("page_id",))
    return (scanned.where(F.size("cells") > 0)
            .select("page_id", F.size("cells").alias("n_matches"), join_texts_expr(F.col("cells")).alias("joined")))


def quote_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worklist quote URLs to fetch again: no page at all (absent), or no page that yields a quote (unusable)."""
    url_lines = read_table(spark, data_dir, "url_lines")
    pages = _quote_pages(spark, data_dir)
    worklist = M.url_list(url_lines.where(F.col("file_name").startswith(WORKLIST_FILES))).select("url").distinct()
    attempts = keyed_join(pages.select("url"), worklist, on=["url"], how="left_semi").groupBy("url").agg(F.count(F.lit(1)).alias("attempts"))
    usable, _missing = worklist_quotes(url_lines, pages)
    return (worklist.join(usable.select("url").distinct(), "url", "left_anti")
            .join(attempts, "url", "left")
            .select("url", F.when(F.col("attempts").isNull(), F.lit("absent")).otherwise(F.lit("unusable"))
                    .alias("reason"), F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts")))
