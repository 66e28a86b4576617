"""Header names that clash, and streams over tables kept as one file or as a folder."""

from pyspark.sql import functions as F

from insiderscan.operators.pages import unique_headers
from insiderscan.session import new_output_path
from insiderscan.streaming import manifest_stream, quote_stream


def test_repeated_headers_get_free_names(spark):
    rows = spark.createDataFrame([(["X", "X.1", "X", " X", "Y"],), ([],)], "h array<string>")
    assert [r.u for r in rows.select(unique_headers(F.col("h")).alias("u")).collect()] == [["X", "X.1", "X.2", "X.3", "Y"], []]


def test_streams_read_files_and_folders_alike(spark, sf0001):
    folder = new_output_path(spark, "as-folders")
    for name, run in (("manifest_lines", manifest_stream.stream_manifest_entries), ("quote_feed", quote_stream.stream_latest_quotes)):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
        one, many = (sorted(map(str, run(spark, d).collect())) for d in (sf0001, folder))
        assert one and one == many, name
