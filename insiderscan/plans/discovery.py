"""Discover jobs over fetched listing pages: tables, links and manifest entries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insiderscan.functions.text import date_token as date_token_expr
from insiderscan.functions.text import reformat_date as reformat_date_expr
from insiderscan.operators import manifest as M
from insiderscan.operators import pages as P
from insiderscan.operators.joins import keyed_join, materialize
from insiderscan.session import new_output_path
from insiderscan.sources import sinks, textfiles
from insiderscan.sources.tables import read_table

# Base of relative filing links on listing pages.
FILINGS_BASE_URL = "https://filings.example"
# Listing date formats, tried in order, and the compact output format.
LISTING_DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")
COMPACT_DATE_FORMAT = "yyyyMMdd"
# Prefixes of the URL-list files: listing seeds and quote worklists.
SEED_FILES = "seeds/"

LISTING_TABLE = P.Table("table", "table", "class", "table")


def _listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages")


def html_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the first listing table of each page, cells keyed by header."""
    return P.html_table(_listing_pages(spark, data_dir))


def table_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """First link of every listing-table cell, made absolute with the filings host."""
    return P.table_links(_listing_pages(spark, data_dir), FILINGS_BASE_URL)


def attach_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing row with its filer and its filing link (pages with unequal counts give nothing)."""
    scanned = P.scan_pages(_listing_pages(spark, data_dir), [LISTING_TABLE], keep=("page_id",))
    paired, _rejected = P.attach_links(scanned, "table", ["page_id"], FILINGS_BASE_URL)
    return paired.select("page_id", "row_pos", P.cell("cells", "Filer").alias("filer"), "link")


def select_by_href(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filer names: texts of links to filing reports."""
    return P.select_by_href(_listing_pages(spark, data_dir), "a", "^/form4/")


def date_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing Date cells cut at the first space, the date part a manifest entry carries."""
    rows = html_table(spark, data_dir)
    return rows.select("page_id", "row_pos", date_token_expr(P.cell("cells", "Date")).alias("date"))


def reformat_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing Date cells parsed with the listing formats and printed as ``yyyyMMdd``."""
    rows = html_table(spark, data_dir)
    formatted = reformat_date_expr(P.cell("cells", "Date"), LISTING_DATE_FORMATS, COMPACT_DATE_FORMAT)
    return rows.select("page_id", "row_pos", formatted.alias("formatted"))


@dataclass
class Discovery:
    entries: DataFrame
    rejected_pages: DataFrame
    refetch: DataFrame
    outcomes: DataFrame


def discover(url_lines: DataFrame, pages: DataFrame, base_url: str = FILINGS_BASE_URL,
             seed_prefix: str = SEED_FILES, materialize_pages: bool = False) -> Discovery:
    """Listing pages named by the seed lists -> manifest entries ``(date, url)``.

    Each seed URL uses its first ready attempt (a page holding the listing
    table). Pages whose link count differs from their row count are rejected
    whole; seeds without a ready attempt are listed for refetch. ``outcomes``
    tells for each seed what came of it. Set ``materialize_pages`` when several
    outputs are used, so that pages are parsed once.
    """
    seeds = (M.url_list(url_lines.where(F.col("file_name").startswith(seed_prefix)))
             .groupBy("url").agg(F.min("line_id").alias("seq")))
    scanned = keyed_join(P.scan_pages(pages, [P.LISTING_MARKER, LISTING_TABLE]), seeds.select("url"), on=["url"], how="left_semi")
    chosen = M.choose_attempt(scanned)
    if materialize_pages:
        chosen = materialize(chosen, "listings")
    ready = chosen.where(F.col("ready"))
    paired, rejected = P.attach_links(ready, "table", ["url", "page_id"], base_url)
    entries = paired.select(F.col("url").alias("listing_url"), "row_pos",
                            date_token_expr(P.cell("cells", "Date")).alias("date"),
                            F.col("link").alias("url"))
    refetch = (seeds.select("url").join(ready.select("url"), "url", "left_anti")
               .join(chosen.select("url", "attempts"), "url", "left")
               .select("url", F.when(F.col("attempts").isNull(), F.lit("absent"))
                       .otherwise(F.lit("unready")).alias("reason"),
                       F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts")))
    unequal = F.size("table.rows") != F.size("table.links")
    outcome = (F.when(F.col("ready").isNull(), "absent").when(~F.col("ready"), "unready")
               .when(unequal, "unequal_links").otherwise("listed"))
    outcomes = (seeds.select("url").join(chosen.select("url", "page_id", "ready", "table"), "url", "left")
                .select("url", outcome.alias("outcome"), F.when(F.col("ready"), F.col("page_id")).alias("page_id"),
                        F.when(F.col("ready") & ~unequal, F.size("table.rows")).otherwise(0).cast("bigint").alias("entries")))
    return Discovery(entries=entries, rejected_pages=rejected, refetch=refetch, outcomes=outcomes)


def run_discovery(url_lines: DataFrame, pages: DataFrame, manifest_path: str, rejected_path: str,
                  refetch_path: str) -> Discovery:
    """Discovery run: append the entries to the manifest as text, file rejected pages with their reason
    and replace the list of seeds to fetch again."""
    found = discover(url_lines, pages, materialize_pages=True)
    textfiles.write_manifest(found.entries, manifest_path)
    sinks.append_table(found.rejected_pages, rejected_path)
    textfiles.write_url_list(found.refetch, refetch_path)
    return found


def discover_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run discovery over the seeded listing pages; returns what came of each seed."""
    found = run_discovery(read_table(spark, data_dir, "url_lines"), _listing_pages(spark, data_dir),
                          new_output_path(spark, "manifest"), new_output_path(spark, "listing-rejections"),
                          new_output_path(spark, "listing-refetch"))
    return found.outcomes


def listing_to_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover job: manifest entries of every seeded listing page."""
    found = discover(read_table(spark, data_dir, "url_lines"), _listing_pages(spark, data_dir))
    return found.entries


def write_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append discovered entries to a new manifest folder as ``date|url`` lines and read them back."""
    path = new_output_path(spark, "manifest")
    textfiles.write_manifest(listing_to_manifest(spark, data_dir), path)
    return textfiles.read_text(spark, path)


def listing_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded listing URLs that gave no manifest entries, with the reason: absent, unready
    (no attempt holds the listing table) or unequal_links (links and rows do not pair)."""
    found = discover(read_table(spark, data_dir, "url_lines"), _listing_pages(spark, data_dir))
    unequal = found.rejected_pages.select("url", F.col("reason"))
    return found.refetch.select("url", "reason").unionByName(unequal)
