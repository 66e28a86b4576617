"""Folders of numbered versions: each write adds one, and readers open only the newest.

Nothing is replaced or removed. A write that stops midway leaves a version without its success mark, which
readers pass over and later writes number past.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "version="


def _folder(spark: SparkSession, path: str):
    """The folder at ``path`` and its file system, whatever store it lies in."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def version_numbers(spark: SparkSession, path: str) -> list[int]:
    """All versions under ``path``, newest first, from one listing of folder names."""
    folder, files = _folder(spark, path)
    if not files.exists(folder):
        return []
    names = (status.getPath().getName() for status in files.listStatus(folder))
    return sorted((int(n[len(_PREFIX):]) for n in names if n.startswith(_PREFIX)), reverse=True)


def version_folder(path: str, number: int) -> str:
    return f"{path.rstrip('/')}/{_PREFIX}{number}"


def is_whole(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` has finished."""
    mark, files = _folder(spark, f"{folder}/_SUCCESS")
    return files.exists(mark)


def newest_version(spark: SparkSession, path: str) -> int | None:
    """The newest version that was written whole, or None."""
    return next((n for n in version_numbers(spark, path) if is_whole(spark, version_folder(path, n))), None)


def add_version(df: DataFrame, path: str, fmt: str = "parquet", after: int | None = None,
                partition_by: Sequence[str] = ()) -> int:
    """Write ``df`` as a new version and return its number.

    With ``after``, the newest version that the caller has read, the write fails where another one was written since.
    """
    numbers = version_numbers(df.sparkSession, path)
    if after is not None and newest_version(df.sparkSession, path) not in (None, after):
        raise RuntimeError(f"{path} has changed since version {after}")
    number = numbers[0] + 1 if numbers else 1
    df.write.mode("errorifexists").format(fmt).partitionBy(*partition_by).save(version_folder(path, number))
    return number
