"""Writers: table snapshots, appends with a row count, and the archive of consumed manifest lines.

Parquet has no UPDATE, so a changed table is written as a new snapshot under
the shared folder and read back; the read-back plan starts from the written
files, which also cuts lineage for later steps. Appends add files to a table
folder and never replace existing ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from insiderscan.session import new_output_path


def write_snapshot(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot and read it back.

    The snapshot goes to a fresh folder under the shared folder, or to ``path``,
    which must not exist yet: snapshots are never written over.
    """
    path = path or new_output_path(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass
class AppendResult:
    path: str
    rows_written: int


def append_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                 options: dict[str, str] | None = None) -> AppendResult:
    """Append ``df`` to the table at ``path`` and report how many rows were written.

    The count comes from an ``Observation`` on the write itself, so the batch
    is computed once.
    """
    obs = Observation("append")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("append").format(fmt)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return AppendResult(path=path, rows_written=int(obs.get.get("rows", 0)))


def append_jdbc(df: DataFrame, url: str, table: str, options: dict[str, str] | None = None) -> int:
    """Append ``df`` to a database table over JDBC; connection settings come from ``options``."""
    obs = Observation("append_jdbc")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").format("jdbc") \
        .option("url", url).option("dbtable", table)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
    return int(obs.get.get("rows", 0))


def archive_manifest(lines: DataFrame, path: str, run_date: str) -> AppendResult:
    """File consumed manifest lines, raw, under ``run_date=<run_date>``.

    The archive is partitioned by run date and appended to, so a second run on
    the same date adds its lines beside the first.
    """
    rows = lines.select(F.lit(run_date).alias("run_date"), "file_name", "line_no", "line")
    return append_table(rows, path, partition_by=["run_date"])
