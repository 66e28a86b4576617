"""Text-line files: URL lists and pipe-delimited manifests.

On disk a URL list is one URL per line and a manifest is ``date|url`` per
line, headerless and unquoted. Read as tables, each line carries its file,
its 1-based line number and a sequence that follows file order then line
order, which is the append order the crawl relies on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insiderscan.operators.manifest import MANIFEST_SEPARATOR
from insiderscan.sources import versions


def write_manifest(entries: DataFrame, path: str, sep: str = MANIFEST_SEPARATOR) -> None:
    """Append ``date<sep>url`` lines, headerless and unquoted, to the manifest folder ``path``."""
    (entries.select(F.concat(F.coalesce("date", F.lit("")), F.lit(sep), F.coalesce("url", F.lit(""))).alias("value"))
     .write.mode("append").text(path))


def write_url_list(urls: DataFrame, path: str, column: str = "url") -> None:
    """Replace the URL list at ``path`` with one URL per line, in no set order.

    Each write adds a version, and ``read_url_list_version`` opens only the newest, so the earlier content is
    gone for readers without any file being deleted.
    """
    versions.add_version(urls.select(F.col(column).alias("value")), path, "text")


def read_url_list_version(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the newest version of the URL list at ``path`` (``line``); no row where there is none."""
    newest = versions.newest_version(spark, path)
    if newest is None:
        return spark.createDataFrame([], "line string")
    return read_text(spark, versions.version_folder(path, newest)).where("line <> ''")


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Every line under ``path`` as ``line`` (order not kept)."""
    return spark.read.text(path).select(F.col("value").alias("line"))
