"""Column names and types of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The stored transaction table, one row per reported transaction.
TXN_COLUMNS = [
    "id", "date", "symbol", "number_of_shares", "acquired_or_disposed",
    "transaction_share_price", "shares_owned_following_transaction", "url",
    "common_stock_or_derivative", "market_cap", "average_volume", "txn_pos",
]

SHARES_TYPE = T.DecimalType(20, 4)

TXN_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("number_of_shares", SHARES_TYPE),
    T.StructField("acquired_or_disposed", T.StringType()),
    T.StructField("transaction_share_price", SHARES_TYPE),
    T.StructField("shares_owned_following_transaction", SHARES_TYPE),
    T.StructField("url", T.StringType()),
    T.StructField("common_stock_or_derivative", T.StringType()),
    T.StructField("market_cap", T.LongType()),
    T.StructField("average_volume", T.LongType()),
    T.StructField("txn_pos", T.IntegerType()),
])

# Columns an extracted filing transaction carries before it is stored.
EXTRACTED_COLUMNS = [
    "url", "txn_pos", "date", "symbol", "number_of_shares", "acquired_or_disposed",
    "transaction_share_price", "shares_owned_following_transaction",
    "common_stock_or_derivative",
]

# The four columns of a screen signal.
SIGNAL_KEYS = ["date", "symbol", "common_stock_or_derivative", "acquired_or_disposed"]

PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
])

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Used manifest lines, as they were.
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("run_date", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

QUOTE_FEED_SCHEMA = T.StructType([
    T.StructField("quote_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("average_volume", T.StringType()),
    T.StructField("market_cap_1k", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])
