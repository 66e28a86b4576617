"""Writers checked by reading back what they wrote (fresh folders under the session's shared folder)."""

from pyspark.sql import functions as F

from insiderscan.session import new_output_path
from insiderscan.sources import sinks, textfiles


def test_write_manifest_appends(spark):
    entries = spark.createDataFrame([("2020-09-11", "https://filings.example/doc/1"),
                                     ("2020-09-10", "https://filings.example/doc/2")], "date string, url string")
    path = new_output_path(spark, "manifest-test")
    textfiles.write_manifest(entries, path)
    textfiles.write_manifest(entries, path)
    lines = sorted(r.line for r in textfiles.read_text(spark, path).collect())
    assert lines == ["2020-09-10|https://filings.example/doc/2"] * 2 + ["2020-09-11|https://filings.example/doc/1"] * 2


def test_write_url_list_overwrites(spark):
    path = new_output_path(spark, "worklist-test")
    textfiles.write_url_list(spark.createDataFrame([("old1",), ("old2",)], "url string"), path)
    textfiles.write_url_list(spark.createDataFrame([("new",)], "url string"), path)
    assert [r.line for r in textfiles.read_url_list_version(spark, path).collect()] == ["new"]


def test_archive_appends_on_same_run_date(spark):
    lines = spark.createDataFrame([("f", 1, "2020-09-11|u"), ("f", 2, " ")], "file_name string, line_no bigint, line string")
    path = new_output_path(spark, "archive-test")
    sinks.archive_manifest(lines, path, "2020-09-11")
    sinks.archive_manifest(lines, path, "2020-09-11")
    back = spark.read.parquet(path)
    assert back.count() == 4
    assert back.where(F.col("line") == " ").count() == 2


def test_append_table_reports_rows(spark):
    path = new_output_path(spark, "append-test")
    first = sinks.append_table(spark.range(5), path)
    second = sinks.append_table(spark.range(3), path)
    assert (first.rows_written, second.rows_written) == (5, 3)
    assert spark.read.parquet(path).count() == 8


def test_snapshot_reads_back(spark):
    df = spark.range(4).withColumn("x", F.col("id") * 2)
    back = sinks.write_snapshot(df, "snapshot-test")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_emptied_url_list_and_undated_manifest_line(spark):
    base = new_output_path(spark, "text")
    textfiles.write_url_list(spark.createDataFrame([("old",)], "url string"), base + "/urls")
    textfiles.write_url_list(spark.createDataFrame([], "url string"), base + "/urls")
    assert textfiles.read_url_list_version(spark, base + "/urls").count() == 0
    textfiles.write_manifest(spark.createDataFrame([(None, "u")], "date string, url string"), base + "/manifest")
    assert [r.value for r in spark.read.text(base + "/manifest").collect()] == ["|u"]
