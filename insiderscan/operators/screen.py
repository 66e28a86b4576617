"""The cluster screen: same-day insider acquisitions in large, liquid stocks.

Candidates are enriched stored rows not already written by an earlier screen.
Per (date, symbol, code) the screen counts same-side rows, per (date, symbol)
the acquisitions and disposals; a row is kept when its group is large enough,
mostly acquisitions, and the stock is liquid and large.

Plan shape: the counts are one aggregation with map-side partial counts, so a
hot symbol is reduced before it is shuffled; the per-(date, symbol) split is
computed on that small aggregate; the qualifying keys are joined back onto the
liquid candidates. No window function
ever holds a whole (date, symbol) group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insiderscan.operators.joins import keyed_join, mark_probable, materialize
from insiderscan.schemas import SIGNAL_KEYS, TXN_COLUMNS

# Default thresholds of the screen.
MIN_VOLUME = 90_000
MIN_CAP = 250_000_000
MIN_RATIO = 0.8
MIN_COUNT = 2

GROUP = ["date", "symbol", "acquired_or_disposed"]
DAY = ["date", "symbol"]


def enriched_rows(txns: DataFrame) -> DataFrame:
    """Rows that carry market data (volume not 0, not NULL) and a symbol that is not ''."""
    return txns.where((F.col("average_volume") != 0) & (F.col("symbol") != ""))


def new_rows(df: DataFrame, seen: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``df`` that equal no row of ``seen`` in every shared column, NULL equal to NULL.

    Repeated left rows stay and repeated seen rows remove nothing extra. Each row has a hash of its columns. Rows
    whose hash does not occur among the seen ones are new without further ado; only the others are shuffled and compared.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c in seen.columns]
    s = seen.select(*[F.col(c).cast(df.schema[c].dataType).alias(f"_s_{c}") for c in cols])
    hashes = s.select(F.xxhash64(*s.columns).alias("_row"))
    marked = mark_probable(df.withColumn("_row", F.xxhash64(*cols)), hashes, "_row").drop("_row")
    alike, new = (marked.where(c).drop("_probable") for c in ("_probable", "not _probable"))
    cond = [alike[c].eqNullSafe(s[f"_s_{c}"]) for c in cols]
    return new.unionByName(alike.join(s, on=cond, how="left_anti"))


def drop_null_code(df: DataFrame) -> DataFrame:
    """Drop rows whose acquired-or-disposed code is NULL; a blank code stays."""
    return df.where(F.col("acquired_or_disposed").isNotNull())


def candidates(txns: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Screen candidates: enriched, new (when ``seen`` is given), with a code and a date."""
    cand = enriched_rows(txns)
    if seen is not None:
        cand = new_rows(cand, seen)
    return drop_null_code(cand).where(F.col("date").isNotNull())


def group_counts(cand: DataFrame) -> DataFrame:
    """Per (date, symbol, code): ``n`` same-side rows, and the day's ``a`` and ``d`` counts.

    The aggregation is partial on the map side; the (date, symbol) split runs on
    the aggregate, which holds a handful of codes per day and symbol.
    """
    day = Window.partitionBy(*DAY)
    code = F.col("acquired_or_disposed")
    return (cand.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("a", F.sum(F.when(code == "A", F.col("n")).otherwise(0)).over(day).cast("bigint"))
            .withColumn("d", F.sum(F.when(code == "D", F.col("n")).otherwise(0)).over(day).cast("bigint")))


def ratio_threshold(min_ratio: float = MIN_RATIO) -> int:
    """``k`` such that ``round(a/(a+d), 5) > min_ratio`` reads ``200000*a > k*(a+d)`` in integers."""
    scaled = round(min_ratio * 200_000)
    if abs(scaled - min_ratio * 200_000) > 1e-6:
        raise ValueError("min_ratio must have at most five decimal places")
    return scaled + 1


def ratio_passes(min_ratio: float = MIN_RATIO) -> Column:
    """Mostly acquisitions: no disposal, or the 5-place ratio strictly above ``min_ratio``."""
    k = ratio_threshold(min_ratio)
    a, d = F.col("a"), F.col("d")
    return (d == 0) | (F.lit(200_000) * a > F.lit(k) * (a + d))


def acquisition_ratio_value() -> Column:
    """Displayed ratio: 1.0 without disposals, else ``a/(a+d)`` to five places."""
    a, d = F.col("a"), F.col("d")
    return F.when(d == 0, F.lit(1.0)).otherwise(F.round(a / (a + d), 5)).cast("double")


def with_counts(cand: DataFrame, columns: Sequence[str] = ("n", "a", "d")) -> DataFrame:
    """Attach group counts to every candidate (skew-safe join on the group key)."""
    counts = group_counts(cand).select(*GROUP, *columns)
    return keyed_join(cand, counts, on=GROUP, how="inner")


def same_side_count(cand: DataFrame) -> DataFrame:
    """Candidates with ``n``: rows sharing their date, symbol and code."""
    return with_counts(cand, ["n"])


def acquisition_ratio(cand: DataFrame) -> DataFrame:
    """Candidates with the day's ``a`` and ``d`` counts for their symbol and the 5-place ratio."""
    return with_counts(cand, ["a", "d"]).withColumn("ratio", acquisition_ratio_value())


def liquidity_filter(df: DataFrame, min_volume: int = MIN_VOLUME, min_cap: int = MIN_CAP) -> DataFrame:
    """Volume and market cap both strictly above their thresholds; NULL fails."""
    return df.where((F.col("average_volume") > min_volume) & (F.col("market_cap") > min_cap))


def qualifying_groups(cand: DataFrame, min_ratio: float = MIN_RATIO, min_count: int = MIN_COUNT) -> DataFrame:
    """(date, symbol, code) groups with at least ``min_count`` rows on a mostly-acquisition day."""
    return (group_counts(cand).where((F.col("n") >= min_count) & ratio_passes(min_ratio))
            .select(*GROUP))


def cluster_filter(cand: DataFrame, min_ratio: float = MIN_RATIO, min_count: int = MIN_COUNT,
                   rows: DataFrame | None = None) -> DataFrame:
    """Candidates (or ``rows`` drawn from them) whose group qualifies; no helper columns added."""
    keys = qualifying_groups(cand, min_ratio, min_count)
    target = cand if rows is None else rows
    return keyed_join(target, keys, on=GROUP, how="left_semi")


def screen_cluster_buys(txns: DataFrame, seen: DataFrame | None = None, min_volume: int = MIN_VOLUME,
                        min_cap: int = MIN_CAP, min_ratio: float = MIN_RATIO, min_count: int = MIN_COUNT,
                        acquisitions_only: bool = False) -> DataFrame:
    """Rows kept by the screen, with the stored columns.

    Counts are taken over all candidates, before the liquidity thresholds; D
    rows and blank codes can pass unless ``acquisitions_only`` is set, which
    keeps only code ``A`` after the counts. ``seen=None`` recomputes over all
    stored rows.
    """
    cand = candidates(txns, seen)
    if seen is not None:
        cand = materialize(cand, "candidates")  # counted, then filtered: the comparison with seen rows runs once
    liquid = liquidity_filter(cand, min_volume, min_cap)
    if acquisitions_only:
        liquid = liquid.where(F.col("acquired_or_disposed") == "A")
    kept = cluster_filter(cand, min_ratio, min_count, rows=liquid)
    return kept.select(*[c for c in TXN_COLUMNS if c in kept.columns])


def changed_groups(before: DataFrame, after: DataFrame, kept: DataFrame) -> DataFrame:
    """The (date, symbol) groups that a screen of ``after`` may judge differently than the last one, of ``before``.

    These are the groups with rows that are not alike in both tables, and those from which the last screen ``kept`` rows,
    as such rows no longer count.
    """
    changed = [new_rows(after, before), new_rows(before, after), kept]
    return reduce(DataFrame.unionAll, [rows.select(*DAY) for rows in changed]).distinct()


def screen_changes(txns: DataFrame, seen: DataFrame, changed: DataFrame, **thresholds) -> DataFrame:
    """``screen_cluster_buys`` over the ``changed`` groups alone.

    All other groups would give what they gave in the last screen, whose kept rows are among ``seen``: nothing. So a
    daily screen compares and counts the groups of that day's rows, not all history.
    """
    in_groups = [keyed_join(rows, changed, on=DAY, how="left_semi") for rows in (txns, seen)]
    return screen_cluster_buys(*in_groups, **thresholds)


def signal_keys(screened: DataFrame) -> DataFrame:
    """Distinct four-column signal keys; keys with a NULL part are dropped."""
    return screened.select(*SIGNAL_KEYS).dropna().distinct()


def group_sums(screened: DataFrame,
               measures: Sequence[tuple[str, str]] = (
                   ("number_of_shares", "total_shares"),
                   ("transaction_share_price", "total_price"),
                   ("shares_owned_following_transaction", "total_owned"))) -> DataFrame:
    """Row count and sums of the measures per signal key (NULL keys dropped, NULL values ignored)."""
    return (screened.dropna(subset=SIGNAL_KEYS).groupBy(*SIGNAL_KEYS)
            .agg(F.count(F.lit(1)).alias("rows"),
                 *[F.sum(col).cast("decimal(30,4)").alias(name) for col, name in measures]))


# Operands up to this magnitude multiply exactly at scale 8 (DECIMAL(18,4) x DECIMAL(18,4)).
_EXACT_OPERAND_LIMIT = 10 ** 14


def exact_product(left: str, right: str) -> Column:
    """Product of two DECIMAL(20,4) columns at full scale 8.

    Spark caps decimal results at 38 digits and would round each product to 6
    places; narrowing the operands first keeps all 8 so that a sum of products
    is rounded once, at the end. Operands beyond 10^14 fall back to the
    6-place product.
    """
    lim = F.lit(_EXACT_OPERAND_LIMIT)
    narrow = (F.abs(F.col(left)) < lim) & (F.abs(F.col(right)) < lim)
    exact = F.col(left).cast("decimal(18,4)") * F.col(right).cast("decimal(18,4)")
    return F.when(narrow, exact).otherwise((F.col(left) * F.col(right)).try_cast("decimal(37,8)"))


def cluster_share_totals(kept: DataFrame) -> DataFrame:
    """Per signal key of screened rows: rows, distinct filings, total shares and total value."""
    value = F.when(F.col("number_of_shares").isNotNull() & F.col("transaction_share_price").isNotNull(),
                   exact_product("number_of_shares", "transaction_share_price"))
    return (kept.dropna(subset=SIGNAL_KEYS).groupBy(*SIGNAL_KEYS)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("url").alias("filings"),
                 F.sum("number_of_shares").cast("decimal(30,4)").alias("total_shares"),
                 F.try_sum(value).cast("decimal(38,6)").alias("total_value")))


# Reference SQL of the screen over the stored tables (DuckDB dialect), used by the tests.
SCREEN_CANDIDATES_SQL = """
SELECT t.* FROM insider_txns t
WHERE t.average_volume <> 0 AND t.symbol <> ''
  AND t.acquired_or_disposed IS NOT NULL AND t.date IS NOT NULL
  {seen_filter}
"""

_SEEN_FILTER = """
  AND NOT EXISTS (SELECT 1 FROM screened_txns s WHERE
      s.id IS NOT DISTINCT FROM t.id AND s.date IS NOT DISTINCT FROM t.date
  AND s.symbol IS NOT DISTINCT FROM t.symbol AND s.number_of_shares IS NOT DISTINCT FROM t.number_of_shares
  AND s.acquired_or_disposed IS NOT DISTINCT FROM t.acquired_or_disposed
  AND s.transaction_share_price IS NOT DISTINCT FROM t.transaction_share_price
  AND s.shares_owned_following_transaction IS NOT DISTINCT FROM t.shares_owned_following_transaction
  AND s.url IS NOT DISTINCT FROM t.url
  AND s.common_stock_or_derivative IS NOT DISTINCT FROM t.common_stock_or_derivative
  AND s.market_cap IS NOT DISTINCT FROM t.market_cap AND s.average_volume IS NOT DISTINCT FROM t.average_volume
  AND s.txn_pos IS NOT DISTINCT FROM t.txn_pos)
"""


def _screen_sql(seen: bool, extra: str = "") -> str:
    cand = SCREEN_CANDIDATES_SQL.format(seen_filter=_SEEN_FILTER if seen else "")
    return f"""
WITH cand AS ({cand}),
n AS (SELECT date, symbol, acquired_or_disposed, count(*) AS n FROM cand GROUP BY ALL),
ad AS (SELECT date, symbol, count(*) FILTER (WHERE acquired_or_disposed = 'A') AS a,
              count(*) FILTER (WHERE acquired_or_disposed = 'D') AS d FROM cand GROUP BY ALL)
SELECT c.id, c.date, c.symbol, c.number_of_shares, c.acquired_or_disposed, c.transaction_share_price,
       c.shares_owned_following_transaction, c.url, c.common_stock_or_derivative, c.market_cap,
       c.average_volume, c.txn_pos
FROM cand c
JOIN n ON n.date = c.date AND n.symbol = c.symbol AND n.acquired_or_disposed = c.acquired_or_disposed
JOIN ad ON ad.date = c.date AND ad.symbol = c.symbol
WHERE c.average_volume > 90000 AND c.market_cap > 250000000 AND n.n >= 2
  AND (ad.d = 0 OR 200000 * ad.a > 160001 * (ad.a + ad.d)) {extra}
"""


SCREEN_CLUSTER_BUYS_SQL = _screen_sql(seen=True)
SCREEN_FULL_RECOMPUTE_SQL = _screen_sql(seen=False)
SCREEN_ACQUISITIONS_ONLY_SQL = _screen_sql(seen=False, extra="AND c.acquired_or_disposed = 'A'")

CLUSTER_SIGNAL_KEYS_SQL = f"""
SELECT DISTINCT date, symbol, common_stock_or_derivative, acquired_or_disposed
FROM ({SCREEN_CLUSTER_BUYS_SQL}) k
WHERE date IS NOT NULL AND symbol IS NOT NULL AND common_stock_or_derivative IS NOT NULL
  AND acquired_or_disposed IS NOT NULL
"""

CLUSTER_SHARE_TOTALS_SQL = f"""
SELECT date, symbol, common_stock_or_derivative, acquired_or_disposed, count(*) AS rows,
       count(DISTINCT url) AS filings, CAST(sum(number_of_shares) AS DECIMAL(30,4)) AS total_shares,
       CAST(sum(CASE WHEN number_of_shares IS NOT NULL AND transaction_share_price IS NOT NULL
                     THEN number_of_shares * transaction_share_price END) AS DECIMAL(38,6)) AS total_value
FROM ({SCREEN_FULL_RECOMPUTE_SQL}) k
WHERE date IS NOT NULL AND symbol IS NOT NULL AND common_stock_or_derivative IS NOT NULL
  AND acquired_or_disposed IS NOT NULL
GROUP BY ALL
"""

ENRICHED_ROWS_SQL = "SELECT * FROM insider_txns WHERE average_volume <> 0 AND symbol <> ''"

NEW_ROWS_SQL = SCREEN_CANDIDATES_SQL.format(seen_filter=_SEEN_FILTER).replace(
    "AND t.acquired_or_disposed IS NOT NULL AND t.date IS NOT NULL", "")

DROP_NULL_CODE_SQL = "SELECT id, acquired_or_disposed FROM insider_txns WHERE acquired_or_disposed IS NOT NULL"

_CAND_FULL = SCREEN_CANDIDATES_SQL.format(seen_filter="")

SAME_SIDE_COUNT_SQL = f"""
WITH cand AS ({_CAND_FULL})
SELECT id, count(*) OVER (PARTITION BY date, symbol, acquired_or_disposed) AS n FROM cand
"""

ACQUISITION_RATIO_SQL = f"""
WITH cand AS ({_CAND_FULL}),
c AS (SELECT id,
        count(*) FILTER (WHERE acquired_or_disposed = 'A') OVER (PARTITION BY date, symbol) AS a,
        count(*) FILTER (WHERE acquired_or_disposed = 'D') OVER (PARTITION BY date, symbol) AS d
      FROM cand)
SELECT id, a, d, CASE WHEN d = 0 THEN 1.0 ELSE round(a / (a + d), 5) END::DOUBLE AS ratio FROM c
"""

LIQUIDITY_FILTER_SQL = """
SELECT id, market_cap, average_volume FROM insider_txns
WHERE average_volume > 90000 AND market_cap > 250000000
"""

CLUSTER_FILTER_SQL = f"""
WITH cand AS ({_CAND_FULL}),
c AS (SELECT *,
        count(*) OVER (PARTITION BY date, symbol, acquired_or_disposed) AS n,
        count(*) FILTER (WHERE acquired_or_disposed = 'A') OVER (PARTITION BY date, symbol) AS a,
        count(*) FILTER (WHERE acquired_or_disposed = 'D') OVER (PARTITION BY date, symbol) AS d
      FROM cand)
SELECT id, date, symbol, number_of_shares, acquired_or_disposed, transaction_share_price,
       shares_owned_following_transaction, url, common_stock_or_derivative, market_cap, average_volume, txn_pos
FROM c WHERE n >= 2 AND (d = 0 OR 200000 * a > 160001 * (a + d))
"""

GROUP_SUMS_SQL = """
SELECT date, symbol, common_stock_or_derivative, acquired_or_disposed, count(*) AS rows,
       CAST(sum(number_of_shares) AS DECIMAL(30,4)) AS total_shares,
       CAST(sum(transaction_share_price) AS DECIMAL(30,4)) AS total_price,
       CAST(sum(shares_owned_following_transaction) AS DECIMAL(30,4)) AS total_owned
FROM screened_txns
WHERE date IS NOT NULL AND symbol IS NOT NULL AND common_stock_or_derivative IS NOT NULL
  AND acquired_or_disposed IS NOT NULL
GROUP BY ALL
"""

SIGNAL_KEYS_SQL = """
SELECT DISTINCT date, symbol, common_stock_or_derivative, acquired_or_disposed FROM screened_txns
WHERE date IS NOT NULL AND symbol IS NOT NULL AND common_stock_or_derivative IS NOT NULL
  AND acquired_or_disposed IS NOT NULL
"""
