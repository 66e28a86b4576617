"""Stored-table scans.

Tables live as Parquet under a data folder (``<folder>/<name>.parquet``) or in
a database reached over JDBC. Scans take a projection and a predicate so that
both reach the reader: Parquet gets them as ``ReadSchema``/``PushedFilters``,
JDBC as the generated ``SELECT``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None,
               where: Column | str | None = None) -> DataFrame:
    """Scan ``name`` under ``data_dir`` with an optional projection and predicate."""
    df = spark.read.parquet(table_path(data_dir, name))
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A table without rows. Unlike one made of an empty Python list, it starts no Python on executors."""
    return spark.range(0).select(*[F.lit(None).cast(field.dataType).alias(field.name) for field in schema])


def read_jdbc(spark: SparkSession, url: str, table: str,
              columns: Sequence[str] | None = None, where: Column | str | None = None,
              partition_column: str | None = "id", lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int = 64,
              options: dict[str, str] | None = None) -> DataFrame:
    """Scan a database table, split into ``num_partitions`` range reads on ``partition_column``.

    Connection settings (driver, user, password ...) come from ``options``;
    none are built in.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if partition_column and lower_bound is not None and upper_bound is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df
