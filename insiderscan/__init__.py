"""insiderscan: insider-trading filing analytics on Spark.

Turns fetched web pages of ownership-change filings into tables and trading
signals: extract tables, links and labelled fields from HTML, reshape filings
into one row per transaction, back-fill market data, and screen for same-day
clusters of insider acquisitions in large, liquid stocks -- in batch or
incrementally with Structured Streaming.

Subpackages:
  functions  native Column expressions (text clean-up) and the in-task HTML tree helper
  operators  DataFrame -> DataFrame building blocks of every stage
  sources    table, text-file and JDBC readers and writers
  plans      runnable jobs over a folder of tables, one per question answered
  streaming  Structured Streaming jobs (manifest ingest, quote upsert, filing extract)
"""

__version__ = "0.1.0"
