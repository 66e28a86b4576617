"""Jobs over crawl text files stored as line tables: URL lists and manifests, and their clean-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insiderscan.functions import text as T
from insiderscan.operators import manifest as M
from insiderscan.session import new_output_path
from insiderscan.sources import sinks
from insiderscan.sources.tables import read_table

# Processing date of the date-filter job, and run date of the archive job.
PROC_DATE = "2023-12-15"
RUN_DATE = "2023-12-29"


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def read_url_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL-list lines stripped of white space; blank lines dropped, repeats kept."""
    return M.url_list(_lines(spark, data_dir, "url_lines")).select("line_id", "file_name", "line_no", "url")


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL-list lines with Unicode white space stripped at both ends."""
    return _lines(spark, data_dir, "url_lines").select("line_id", T.strip_text("line").alias("stripped"))


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest lines split into date and url; malformed lines flagged, not dropped."""
    parsed = M.parse_manifest(_lines(spark, data_dir, "manifest_lines"))
    return parsed.select(F.col("line_id").alias("seq"), "file_name", "line_no", "date", "url", "error")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stripped URLs per URL-list file, each with its first line number."""
    urls = M.url_list(_lines(spark, data_dir, "url_lines"))
    return M.dedup_keep_first(urls, ["file_name", "url"], "line_no")


def filter_proc_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed manifest entries of the processing date, compared as text."""
    parsed = M.well_formed(M.parse_manifest(_lines(spark, data_dir, "manifest_lines")))
    return M.filter_proc_date(parsed, PROC_DATE).select("line_id", "date", "url")


def split_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces 2 and -1 of each stripped manifest line split on '/', each preceded by '#'."""
    lines = _lines(spark, data_dir, "manifest_lines")
    return lines.select("line_id", T.split_pick(T.strip_text("line"), "/", [2, -1], "#").alias("picked"))


def remove_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed volumes with commas and white space, then 'N/A', deleted."""
    feed = read_table(spark, data_dir, "quote_feed", ["quote_id", "average_volume"])
    return feed.select("quote_id", T.remove_patterns("average_volume", [",", "\\s"], "N/A").alias("cleaned"))


def scale_thousands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed market caps in thousands turned into dollars; non-integer text gives NULL."""
    feed = read_table(spark, data_dir, "quote_feed", ["quote_id", "market_cap_1k"])
    return feed.select("quote_id", T.scale_thousands("market_cap_1k").alias("market_cap"))


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every consumed manifest line under the run date and read the archive back."""
    path = new_output_path(spark, "manifest-archive")
    sinks.archive_manifest(_lines(spark, data_dir, "manifest_lines"), path, RUN_DATE)
    return (spark.read.parquet(path)
            .select(F.col("run_date").cast("string").alias("run_date"), "file_name", "line_no", "line"))


# Reference SQL (DuckDB dialect) over the line tables, used by the tests.
_WS = T.WHITESPACE_CHARS.replace("'", "''")
_RE2_WS = "".join(f"\\x{{{ord(c):x}}}" for c in T.WHITESPACE_CHARS)

READ_URL_LIST_SQL = f"""
SELECT line_id, file_name, line_no, trim(line, '{_WS}') AS url FROM url_lines WHERE trim(line, '{_WS}') <> ''
"""

STRIP_TEXT_SQL = f"SELECT line_id, trim(line, '{_WS}') AS stripped FROM url_lines"

_PARSED = f"""
SELECT line_id, file_name, line_no, string_split(trim(line, '{_WS}'), '|') AS parts FROM manifest_lines
"""

READ_MANIFEST_SQL = f"""
SELECT line_id AS seq, file_name, line_no,
       CASE WHEN len(parts) = 2 THEN parts[1] END AS date,
       CASE WHEN len(parts) = 2 THEN parts[2] END AS url,
       CASE WHEN len(parts) <> 2 THEN 'malformed' END AS error
FROM ({_PARSED}) p
"""

DEDUP_KEEP_FIRST_SQL = f"""
SELECT file_name, trim(line, '{_WS}') AS url, min(line_no) AS line_no FROM url_lines
WHERE trim(line, '{_WS}') <> '' GROUP BY ALL
"""

FILTER_PROC_DATE_SQL = f"""
SELECT line_id, parts[1] AS date, parts[2] AS url FROM ({_PARSED}) p
WHERE len(parts) = 2 AND parts[1] = '2023-12-15'
"""

SPLIT_PICK_SQL = f"""
WITH p AS (SELECT line_id, string_split(trim(line, '{_WS}'), '/') AS parts FROM manifest_lines)
SELECT line_id, '#' || coalesce(trim(parts[3], '{_WS}'), '') || '#' || coalesce(trim(parts[-1], '{_WS}'), '')
       AS picked
FROM p
"""

REMOVE_PATTERNS_SQL = f"""
SELECT quote_id, regexp_replace(regexp_replace(average_volume, ',|[{_RE2_WS}]', '', 'g'), 'N/A', '', 'g')
       AS cleaned
FROM quote_feed
"""

SCALE_THOUSANDS_SQL = """
SELECT quote_id,
       CASE WHEN regexp_full_match(market_cap_1k, '[+-]?[0-9]+')
                 AND try_cast(market_cap_1k AS HUGEINT) * 1000
                     BETWEEN -9223372036854775808 AND 9223372036854775807
            THEN CAST(try_cast(market_cap_1k AS HUGEINT) * 1000 AS BIGINT) END AS market_cap
FROM quote_feed
"""

ARCHIVE_MANIFEST_SQL = "SELECT '2023-12-29' AS run_date, file_name, line_no, line FROM manifest_lines"
