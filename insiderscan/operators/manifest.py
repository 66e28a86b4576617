"""Crawl manifests and URL lists, and the choice of a fetched attempt per URL.

A manifest line is ``date|url``. Lines are stripped of Unicode white space,
split on the literal separator with no quoting, and lines without exactly two
fields are flagged rather than failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insiderscan.functions.text import regex_escape, strip_text

MANIFEST_SEPARATOR = "|"
MALFORMED = "malformed"


def url_list(lines: DataFrame, line: str = "line") -> DataFrame:
    """URL-list lines stripped of white space; blank lines dropped, repeats kept."""
    return (lines.withColumn("url", strip_text(line))
            .where(F.col("url") != "")
            .drop(line))


def parse_manifest(lines: DataFrame, line: str = "line", sep: str = MANIFEST_SEPARATOR) -> DataFrame:
    """Split each stripped manifest line into ``date`` and ``url``; other field counts get ``error``."""
    parts = F.split(strip_text(line), regex_escape(sep), -1)
    good = F.size(parts) == 2
    return (lines.withColumn("_parts", parts)
            .withColumn("date", F.when(good, F.get("_parts", 0)))
            .withColumn("url", F.when(good, F.get("_parts", 1)))
            .withColumn("error", F.when(~good, F.lit(MALFORMED)))
            .drop("_parts"))


def well_formed(manifest: DataFrame) -> DataFrame:
    """Manifest entries that split into exactly a date and a URL."""
    return manifest.where(F.col("error").isNull())


def filter_proc_date(manifest: DataFrame, proc_date: str) -> DataFrame:
    """Entries of one processing date, compared as text; ``'all'`` keeps every entry."""
    if proc_date == "all":
        return manifest
    return manifest.where(F.col("date") == F.lit(proc_date))


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per distinct ``keys`` with the smallest ``order`` value (first occurrence)."""
    return df.groupBy(*keys).agg(F.min(order).alias(order))


def wanted_urls(manifest_lines: DataFrame) -> DataFrame:
    """Distinct URLs of well-formed manifest lines, each with the first line that names it."""
    parsed = well_formed(parse_manifest(manifest_lines))
    return parsed.groupBy("url").agg(F.min("line_id").alias("seq"))


def attempt_order(ready: Column | str = "ready") -> list[Column]:
    """Ordering of a URL's fetched attempts: ready ones first by (attempt, fetched_at,
    page_id); when none is ready, the last attempt comes first."""
    r = F.col(ready) if isinstance(ready, str) else ready
    return [r.desc(),
            F.when(r, F.col("attempt")).asc(), F.when(r, F.col("fetched_at")).asc(),
            F.when(r, F.col("page_id")).asc(),
            F.col("attempt").desc(), F.col("fetched_at").desc(), F.col("page_id").desc()]


def choose_attempt(pages: DataFrame, ready: str = "ready", url: str = "url") -> DataFrame:
    """Keep one attempt per URL: the first ready one, else the last one. Adds ``attempts``.

    A URL has only a handful of attempts, so partitioning by URL never builds a large group.
    """
    w = Window.partitionBy(url).orderBy(*attempt_order(ready))
    whole = Window.partitionBy(url)
    return (pages.withColumn("_rank", F.row_number().over(w))
            .withColumn("attempts", F.count(F.lit(1)).over(whole))
            .where(F.col("_rank") == 1).drop("_rank"))


def ready_pages(wanted: DataFrame, marked: DataFrame, ready: str = "ready") -> DataFrame:
    """For each wanted URL: the chosen page id (first ready attempt, else last, else NULL),
    whether it is ready, and how many attempts were fetched."""
    chosen = choose_attempt(marked, ready)
    return (wanted.select("url").join(chosen.select("url", "page_id", ready, "attempts").hint("merge"), "url", "left")
            .select("url", "page_id", F.coalesce(F.col(ready), F.lit(False)).alias("ready"),
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts")))


def refetch_list(ready: DataFrame) -> DataFrame:
    """Wanted URLs without a ready attempt: ``absent`` (never fetched) or ``unready``."""
    return (ready.where(~F.col("ready"))
            .select("url", F.when(F.col("page_id").isNull(), F.lit("absent"))
                    .otherwise(F.lit("unready")).alias("reason"), "attempts"))
