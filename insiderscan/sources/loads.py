"""A store of loads: all tables that one load writes become visible together, or not at all.

Each load writes its tables to a folder of its own. A list of finished loads, kept in versions, names the folders that
readers see. A load stopped at any point before its entry in that list leaves nothing visible, so it can simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from insiderscan.sources import versions
from insiderscan.sources.tables import empty_table


class LoadStore:
    """The loads under ``path``, as they were when this object was made. One load runs at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._list = f"{self.path}/finished"
        self._version = versions.newest_version(spark, self._list) or 0
        # One short line per load that ever ran: it grows with the schedule, not with the data.
        self.loads = [] if not self._version else [
            row.value for row in spark.read.text(versions.version_folder(self._list, self._version)).collect()]

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """``table`` of all finished loads."""
        if not self.loads:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{load}/{table}" for load in self.loads])

    def add(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write ``tables`` as one load and return them as written.

        Fails, and leaves nothing visible, where another load has finished since this object was made.
        """
        load = f"load-{uuid.uuid4().hex}"
        written = {}
        for name, table in tables.items():
            table.write.mode("errorifexists").parquet(f"{self.path}/{load}/{name}")
            written[name] = self.spark.read.schema(table.schema).parquet(f"{self.path}/{load}/{name}")
        self._finish(load)
        return written

    def _finish(self, load: str) -> None:
        names = self.spark.createDataFrame([(name,) for name in [*self.loads, load]], "value string").coalesce(1)
        self._version = versions.add_version(names, self._list, "text", after=self._version)
        self.loads.append(load)
