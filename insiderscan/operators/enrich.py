"""Market-data enrichment of stored transactions.

A stored transaction waits for market data while ``average_volume = 0``.
Quotes (from the raw feed or from fetched quote pages) are validated, reduced
to one per symbol, and back-filled onto pending rows of that symbol. The
per-symbol quote table is bounded by the number of listed issuers, so it is
broadcast after its size has been measured; the large transaction table is
never shuffled by the skewed symbol column.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field
from itertools import islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insiderscan.functions.text import normalize_symbol, plain_integer, strip_text
from insiderscan.operators.joins import materialize, keyed_join

# Quote pages are addressed by lower-case symbol under this prefix.
QUOTE_URL_PREFIX = "https://quotes.example/stocks/quote/"
# Symbols holding any of these characters cannot be looked up (class suffixes, ticker lists).
UNRESOLVABLE_SYMBOL_CHARS = "[.,/:]"
# Worklist size of one enrichment round.
ROUND_BATCH = 140


def _as_date(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, (_dt.date, _dt.datetime)):
        as_of = as_of.isoformat()[:10]
    return F.to_date(F.lit(as_of))


def is_pending(symbol: str = "symbol", volume: str = "average_volume") -> Column:
    """Waiting for market data (volume exactly 0; NULL is not pending) with a symbol that can be looked up."""
    s = F.col(symbol)
    return ((F.col(volume) == 0) & s.isNotNull() & (F.trim(s) != "")
            & (F.upper(s) != "NONE") & ~s.rlike(UNRESOLVABLE_SYMBOL_CHARS))


def pending_rows(txns: DataFrame) -> DataFrame:
    """Rows still waiting for market data whose symbol can be looked up."""
    return txns.where(is_pending())


def is_recent(as_of, days: int = 1, date: str = "date") -> Column:
    """Dated on or after ``as_of - days``, or undated."""
    return F.col(date).isNull() | (F.col(date) >= F.date_sub(_as_date(as_of), days))


def filter_recent(df: DataFrame, as_of, days: int = 1) -> DataFrame:
    """Rows dated on or after ``as_of - days``; undated rows stay."""
    return df.where(is_recent(as_of, days))


def newest_rows(df: DataFrame, n: int = ROUND_BATCH) -> DataFrame:
    """The ``n`` rows with the highest id (a distributed top-k)."""
    return df.orderBy(F.col("id").desc()).limit(n)


def quote_url(symbol: Column | str = "symbol", prefix: str = QUOTE_URL_PREFIX) -> Column:
    """The quote-page URL of a symbol: the prefix and the stripped, lower-cased symbol."""
    return F.concat(F.lit(prefix), F.lower(strip_text(symbol)))


def quote_urls(df: DataFrame, prefix: str = QUOTE_URL_PREFIX) -> DataFrame:
    """Distinct quote-page URLs of the rows' symbols."""
    return df.select(quote_url("symbol", prefix).alias("url")).distinct()


def quote_worklist(txns: DataFrame, as_of, batch: int | None = ROUND_BATCH, days: int = 1,
                   prefix: str = QUOTE_URL_PREFIX) -> DataFrame:
    """Quote URLs of one enrichment round: newest ``batch`` pending rows, then the date test."""
    pending = pending_rows(txns)
    if batch is not None:
        pending = newest_rows(pending, batch)
    return quote_urls(filter_recent(pending, as_of, days), prefix)


def pending_count(txns: DataFrame, as_of, days: int = 1) -> DataFrame:
    """One row: recent pending rows (rows, not symbols)."""
    return txns.where(is_pending() & is_recent(as_of, days)).agg(F.count(F.lit(1)).alias("pending"))


def pending_progress(txns: DataFrame, quotes: DataFrame, as_of, days: int = 1) -> DataFrame:
    """Recent pending rows before and after back-filling ``quotes``, and whether to run another round.

    Both counts come from one pass over the back-filled table, which carries
    each row's pending status from before the update.
    """
    marked = txns.withColumn("_before", is_pending() & is_recent(as_of, days))
    updated = backfill_quotes(marked, quotes)
    return (updated.agg(F.count_if("_before").alias("pending_before"),
                        F.count_if(is_pending() & is_recent(as_of, days)).alias("pending_after"))
            .withColumn("keep_going", F.col("pending_after") != F.col("pending_before")))


# ---------------------------------------------------------------------------
# Quotes


def validate_quote_feed(feed: DataFrame) -> DataFrame:
    """Typed values of raw quote records and the first reason each bad one fails.

    Reasons in order: ``blank_symbol``, ``bad_volume`` (not plain digits),
    ``bad_cap`` (not plain digits), ``repeat`` (an earlier quote_id carries the
    same symbol, values and receipt time); NULL for a valid record.
    """
    typed = feed.select(
        "quote_id", normalize_symbol("symbol").alias("symbol"),
        plain_integer("average_volume").alias("average_volume"),
        F.try_multiply(plain_integer("market_cap_1k"), F.lit(1000).cast("bigint")).alias("market_cap"),
        "received_at")
    same = Window.partitionBy("symbol", "average_volume", "market_cap", "received_at").orderBy("quote_id")
    reason = (F.when(F.col("symbol").isNull() | (F.col("symbol") == ""), F.lit("blank_symbol"))
              .when(F.col("average_volume").isNull(), F.lit("bad_volume"))
              .when(F.col("market_cap").isNull(), F.lit("bad_cap"))
              .when(F.row_number().over(same) > 1, F.lit("repeat")))
    return typed.withColumn("reason", reason)


def valid_feed_quotes(feed: DataFrame) -> DataFrame:
    """Feed records with a symbol and plain-digit volume and cap; cap in dollars."""
    return (feed.select(
        "quote_id", normalize_symbol("symbol").alias("symbol"),
        plain_integer("average_volume").alias("average_volume"),
        F.try_multiply(plain_integer("market_cap_1k"), F.lit(1000).cast("bigint")).alias("market_cap"),
        F.col("received_at").alias("seen_at"), F.col("quote_id").alias("seen_seq"))
        .where((F.col("symbol") != "") & F.col("average_volume").isNotNull() & F.col("market_cap").isNotNull()))


def choose_quotes(quotes: DataFrame, symbol: str = "symbol", seen_at: str = "seen_at",
                  seen_seq: str = "seen_seq", carry: tuple[str, ...] = ()) -> DataFrame:
    """One quote per symbol: the earliest with a non-zero volume, else the latest.

    Earliest and latest follow ``(seen_at, seen_seq)``. An aggregation with
    map-side partial results, so a symbol with many quotes never meets in one
    place before being reduced.
    """
    payload = F.struct(F.col("average_volume"), F.col("market_cap"), F.col(seen_at).alias("_at"),
                       F.col(seen_seq).alias("_seq"), *[F.col(c) for c in carry])
    order = F.struct(F.col(seen_at), F.col(seen_seq))
    chosen = (quotes.groupBy(symbol)
              .agg(F.min_by(payload, F.when(F.col("average_volume") != 0, order)).alias("_first"),
                   F.max_by(payload, order).alias("_last"))
              .select(F.col(symbol).alias("symbol"), F.coalesce("_first", "_last").alias("_q")))
    return chosen.select("symbol", "_q.average_volume", "_q.market_cap",
                         F.col("_q._at").alias(seen_at), F.col("_q._seq").alias(seen_seq),
                         *[F.col(f"_q.{c}").alias(c) for c in carry])


def backfill_quotes(txns: DataFrame, quotes: DataFrame) -> DataFrame:
    """Set market cap and volume on every row with volume 0 whose normalised symbol has a quote.

    ``quotes`` is one row per upper-cased symbol (``symbol``, ``average_volume``,
    ``market_cap``). Other rows, NULL volume included, are unchanged. Running it
    twice changes nothing more.
    """
    q = quotes.select(F.col("symbol").alias("_qsym"), F.col("average_volume").alias("_qvol"),
                      F.col("market_cap").alias("_qcap"))
    keyed = txns.withColumn("_qsym", normalize_symbol("symbol"))
    joined = keyed_join(keyed, q, on=["_qsym"], how="left")
    hit = (F.col("average_volume") == 0) & F.col("_qvol").isNotNull()
    out = (joined.withColumn("market_cap", F.when(hit, F.col("_qcap")).otherwise(F.col("market_cap")))
           .withColumn("average_volume", F.when(hit, F.col("_qvol")).otherwise(F.col("average_volume"))))
    return out.select(*[c for c in txns.columns])


@dataclass
class BackfillResult:
    """Outcome of iterative enrichment: the final table and the recent pending count after each round."""
    table: DataFrame
    pending_before: int
    pending_after_round: list[int] = field(default_factory=list)

    @property
    def rounds(self) -> int:
        return len(self.pending_after_round)


def backfill_until_stable(txns: DataFrame, quotes: DataFrame, as_of, batch: int | None = ROUND_BATCH,
                          days: int = 1, rounds_per_fetch: int = 256) -> BackfillResult:
    """Repeat enrichment rounds until a round leaves the recent pending count unchanged.

    One round takes the ``batch`` pending rows with the highest id, keeps the recent ones, and back-fills every
    volume-0 row of their symbols that have a quote. A round depends only on the newest rows still pending, so the
    newest ``rounds_per_fetch * batch`` are fetched together, a fixed number, and rounds are replayed on them until
    fewer than ``batch`` are left. The table is rewritten once at the end. ``batch=None`` takes all pending rows at once.
    """
    quotes = quotes.select("symbol", "average_volume", "market_cap")
    known = quotes.select(F.col("symbol").alias("sym"), (F.col("average_volume") != 0).alias("resolves"))
    work = materialize(keyed_join(
        pending_rows(txns).select("id", is_recent(as_of, days).alias("recent"), normalize_symbol("symbol").alias("sym")),
        known, on=["sym"], how="left"))
    waiting = materialize(work.where("recent and resolves").groupBy("sym").agg(F.count("*").alias("waiting")))
    result = BackfillResult(table=txns, pending_before=work.where("recent").count())
    if batch is None:
        done = work.where("recent and resolves is not null").select("sym").distinct()
        left = result.pending_before - (waiting.agg(F.sum("waiting")).first()[0] or 0)
        result.pending_after_round = [left] if left == result.pending_before else [left, left]
    else:
        done, pending, stable = txns.sparkSession.createDataFrame([], "sym string, resolves boolean"), result.pending_before, False
        while not stable:
            size = batch * rounds_per_fetch
            newest = newest_rows(work.join(done.where("resolves"), "sym", "left_anti"), size).join(waiting, "sym", "left").collect()
            newest.sort(key=lambda row: -row.id)
            counts, filled, stable = replay_rounds(newest, batch, pending, len(newest) < size)
            result.pending_after_round += counts
            pending = counts[-1]
            done = materialize(done.unionByName(txns.sparkSession.createDataFrame([*filled.items()], done.schema)), small=True)
    result.table = backfill_quotes(txns, quotes.join(done.select(F.col("sym").alias("symbol")), "symbol", "left_semi"))
    return result


def replay_rounds(rows: list, batch: int, pending: int, all_fetched: bool) -> tuple[list[int], dict[str, bool], bool]:
    """Enrichment rounds on the newest pending ``rows``, highest id first, for as long as these suffice.

    Returns the recent pending count after each round, the symbols filled with whether that settles them, and
    whether the last round changed nothing.
    """
    counts: list[int] = []
    filled: dict[str, bool] = {}
    while True:
        picked = list(islice((row for row in rows if not filled.get(row.sym)), batch))
        if len(picked) < batch and not all_fetched:
            return counts, filled, False
        found = {row.sym: row for row in picked if row.recent and row.resolves is not None}
        filled.update((sym, row.resolves) for sym, row in found.items())
        counts.append(pending - sum(row.waiting for row in found.values() if row.resolves))
        if counts[-1] == pending:
            return counts, filled, True
        pending = counts[-1]
