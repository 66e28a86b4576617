"""Runnable jobs over a folder of tables.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds the tables as
``<name>.parquet``. Jobs return a DataFrame and never collect rows to the
driver; jobs that write (snapshots, manifests, appends) write under the
session's shared folder (``spark.checkpoint.dir``).
"""
