"""From label/value grid rows to typed filing transactions.

A filing page's grid is an ordered list of (label, value) rows whose meaning
depends on earlier rows: section headings apply to the rows below them, a
``Value`` row continues the previous label, a footnote id after a share count
stands for the price. Over a table of grid rows, operators resolve that order
with window functions partitioned by the page key and ordered by grid position.
Records are made from whole pages, so there each grid is resolved in its own
array, and its rows are neither shuffled nor sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insiderscan.functions.text import ascii_only, join_texts, plain_decimal, regex_escape, strip_text
from insiderscan.operators.pages import explode_items

# Section headings of a filing grid, as written on the page.
SECTION_HEADINGS = ["Non Derivative Transaction", "Derivative Transaction",
                    "Non Derivative Holding", "Derivative Holding"]

# Grid labels the extraction reads.
SYMBOL_LABEL = "Issuer Trading Symbol"
SHARES_LABEL = "Transaction Shares"
PRICE_LABEL = "Transaction Price Per Share"
CODE_LABEL = "Transaction Acquired Disposed Code"
OWNED_LABEL = "Shares Owned Following Transaction"
OWNED_ALIAS = "Value Owned Following Transaction"
FOOTNOTE_LABEL = "Footnote Id"
FOOTNOTE_PRICE_LABEL = "@attributes Id"
CONTINUATION_LABEL = "Value"

# Faults that keep a filing from loading.
UNREADABLE = ["leading_value", "no_section", "short_list"]


def _window(key: str):
    return Window.partitionBy(key).orderBy("pos")


def _heading(label: Column) -> Column:
    """The section that a heading starts; NULL for other labels."""
    return F.when(label.isin(SECTION_HEADINGS), F.regexp_replace(label, " ", "_"))


def _own_key(label: Column, previous: Column) -> Column:
    """The key that a row has by its own label, given the previous one; NULL where it continues the row above."""
    key = (F.when((label == FOOTNOTE_PRICE_LABEL) & (previous == SHARES_LABEL), PRICE_LABEL)
           .when(label == OWNED_ALIAS, OWNED_LABEL).otherwise(label))
    return F.when(label != CONTINUATION_LABEL, key)


def carry_section(rows: DataFrame, key: str = "page_id") -> DataFrame:
    """Tag every grid row with the latest heading at or before it (spaces as ``_``), NULL before any."""
    w = _window(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("section", F.last(_heading(F.col("label")), ignorenulls=True).over(w))


def resolve_labels(rows: DataFrame, key: str = "page_id") -> DataFrame:
    """Effective key of every grid row except footnote markers; adds ``key_label`` and ``page_rejected``.

    ``@attributes Id`` right after a share count is the price; the owned-value
    alias maps to the owned-shares label; ``Value`` continues the previous
    row's key. Because no rewrite produces or removes the share-count label, the
    previous key is the key of the latest non-``Value`` row, found with two
    forward-fill windows over the same ordering. A page whose first kept row is
    ``Value`` has no key to continue and is rejected.
    """
    kept = rows.where(F.col("label").isNull() | (F.col("label") != FOOTNOTE_LABEL))
    before = _window(key).rowsBetween(Window.unboundedPreceding, -1)
    whole = _window(key).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev_label = F.last(F.when(F.col("label") != CONTINUATION_LABEL, F.col("label")), ignorenulls=True).over(before)
    resolved = (kept.withColumn("_prev_label", prev_label)
                .withColumn("_base", _own_key(F.col("label"), F.col("_prev_label")))
                .withColumn("key_label", F.coalesce(
                    F.col("_base"), F.last("_base", ignorenulls=True).over(before))))
    return (resolved
            .withColumn("page_rejected",
                        F.max(F.col("key_label").isNull() & F.col("label").isNotNull()).over(whole))
            .drop("_prev_label", "_base"))


def resolved_grid(cells: Column) -> Column:
    """Sections and effective keys of one page's stripped grid: its rows with a value as ``key, section, value``.

    By the rules of ``carry_section`` and ``resolve_labels``, for a grid without footnote markers.
    """
    def step(state: Column, cell: Column) -> Column:
        label = cell["label"]
        section = F.coalesce(_heading(label), state["section"])
        key = F.coalesce(_own_key(label, state["previous"]), state["key"])
        found = F.array_append(state["found"], F.struct(key.alias("key"), section.alias("section"), cell["value"].alias("value")))
        return F.struct(
            section.alias("section"),
            F.coalesce(F.when(label != CONTINUATION_LABEL, label), state["previous"]).alias("previous"),
            key.alias("key"),
            F.when(cell["value"].isNotNull(), found).otherwise(state["found"]).alias("found"))

    nothing = F.lit(None).cast("string")
    start = F.struct(nothing.alias("section"), nothing.alias("previous"), nothing.alias("key"),
                     F.array().cast("array<struct<key: string, section: string, value: string>>").alias("found"))
    return F.aggregate(cells, start, step, lambda state: state["found"])


def collect_by_label(rows: DataFrame, key: str = "page_id") -> DataFrame:
    """Per page with grid rows, a map of label to its non-NULL values in grid order.

    Labels seen only without a value are absent; a page whose rows all lack
    values gets an empty map.
    """
    per_label = (rows.groupBy(key, "label")
                 .agg(F.array_sort(F.collect_list(
                     F.when(F.col("value").isNotNull(), F.struct("pos", "value")))).alias("_vals")))
    entry = F.when(F.size("_vals") > 0, F.struct("label", F.transform("_vals", lambda v: v["value"])))
    return (per_label.groupBy(key)
            .agg(F.map_from_entries(F.collect_list(entry)).alias("values_by_label")))


def filing_records(scanned: DataFrame, key: str = "page_id",
                   page_columns: Sequence[str] = ("page_id", "url"),
                   grid: str = "grid", published: str = "published") -> DataFrame:
    """One record per scanned filing page: url, published text, symbol and the transaction lists.

    ``scanned`` holds one row per page with a grid array and the raw texts of
    the published-date elements. Lists follow grid order; ``sections`` gives
    the section in force for each share count. Pages whose labels cannot be
    resolved, or that give a share count before any heading, get
    ``error = 'rejected'`` and NULL lists. Pages without a grid get empty lists.
    ``fault`` names the first thing that is wrong with a page: ``leading_value``, ``no_section`` or
    ``short_list``, which all keep it from loading, or ``no_shares``, which loads as one blank row.
    """
    page_columns = list(dict.fromkeys([key, *page_columns]))
    cells = F.transform(F.coalesce(grid, F.array()), lambda c: F.struct(strip_text(c["label"]).alias("label"), strip_text(c["value"]).alias("value")))
    pages = scanned.select(*page_columns, ascii_only(join_texts(F.col(published))).alias("published"), cells.alias("_cells"))
    pages = pages.withColumn("_cells", F.filter("_cells", lambda c: c["label"].isNull() | (c["label"] != FOOTNOTE_LABEL)))
    # Only a ``Value`` row with no label above it has no key.
    first_label = F.get(F.filter("_cells", lambda c: c["label"].isNotNull()), F.lit(0))["label"]
    pages = pages.select(*page_columns, "published", resolved_grid(F.col("_cells")).alias("_found"),
                         F.coalesce(first_label == CONTINUATION_LABEL, F.lit(False)).alias("_rejected"))

    def rows_of(label: str) -> Column:
        return F.filter("_found", lambda row: row["key"] == label)

    lists = {"_shares": SHARES_LABEL, "_prices": PRICE_LABEL, "_codes": CODE_LABEL, "_owned": OWNED_LABEL, "_symbol": SYMBOL_LABEL}
    records = pages.select(*page_columns, "published", "_rejected", *[rows_of(label).alias(name) for name, label in lists.items()])
    orphan = F.exists("_shares", lambda s: s["section"].isNull())
    bad = F.col("_rejected") | orphan

    n = F.size("_shares")
    short = (F.size("_prices") < n) | (F.size("_codes") < n) | (F.size("_owned") < n)

    def vals(c):
        return F.transform(c, lambda s: s["value"])

    return records.select(
        *page_columns, "published",
        F.when(F.col("_rejected"), F.lit("")).otherwise(F.array_join(vals("_symbol"), "|")).alias("symbol"),
        F.when(~bad, vals("_shares")).alias("shares"),
        F.when(~bad, F.transform("_shares", lambda s: s["section"])).alias("sections"),
        F.when(~bad, vals("_prices")).alias("prices"),
        F.when(~bad, vals("_codes")).alias("codes"),
        F.when(~bad, vals("_owned")).alias("owned"),
        F.when(bad, F.lit("rejected")).alias("error"),
        F.when(F.col("_rejected"), "leading_value").when(orphan, "no_section").when(short, "short_list")
        .when(n == 0, "no_shares").alias("fault"),
    )


def explode_aligned(records: DataFrame, keys: Sequence[str] = ("page_id",),
                    carry: Sequence[str] = ("url", "published", "symbol"), fill: str = "") -> DataFrame:
    """One row per transaction position, taking element ``txn_pos`` of every list.

    ``n`` is the length of ``shares``. No share count gives one row filled with
    ``fill``. A record whose other lists are shorter than ``n`` is rejected (see
    ``short_records``); elements past ``n`` are ignored, so positions align.
    """
    n = F.size("shares")
    ok = F.col("error").isNull() & ~short_condition()
    blank = F.array(F.struct(*[F.lit(fill).alias(c) for c in ("section", "shares", "price", "code", "owned")]))
    zipped = F.arrays_zip(
        F.slice("sections", 1, n).alias("section"), F.slice("shares", 1, n).alias("shares"),
        F.slice("prices", 1, n).alias("price"), F.slice("codes", 1, n).alias("code"),
        F.slice("owned", 1, n).alias("owned"))
    carry = [c for c in carry if c not in keys]
    return (explode_items(records, [*keys, *carry], F.when(ok, F.when(n == 0, blank).otherwise(zipped)), "txn_pos", "t")
            .select(*keys, F.col("txn_pos").cast("int").alias("txn_pos"), *carry,
                    "t.section", "t.shares", "t.price", "t.code", "t.owned"))


def short_condition():
    """A record with share counts whose price, code or owned list is shorter than its share list."""
    n = F.size("shares")
    return (n > 0) & ((F.size("prices") < n) | (F.size("codes") < n) | (F.size("owned") < n))


def short_records(records: DataFrame, keys: Sequence[str] = ("page_id",)) -> DataFrame:
    """Records rejected by ``explode_aligned`` because a list is shorter than ``shares``."""
    return (records.where(F.col("error").isNull() & short_condition())
            .select(*keys, F.size("shares").alias("shares"), F.size("prices").alias("prices"),
                    F.size("codes").alias("codes"), F.size("owned").alias("owned"),
                    F.lit("short_list").alias("reason")))


def split_tagged(records: DataFrame, keys: Sequence[str] = ("page_id",), sep: str = "~") -> DataFrame:
    """Split ``section~shares`` strings into type and share count per transaction position.

    If any tagged string of a page does not split into exactly two parts, every
    row of that page gets blank type and shares; no share count gives one blank row.
    """
    tagged = F.transform(F.arrays_zip("sections", "shares"),
                         lambda z: F.concat(z["sections"], F.lit(sep), z["shares"]))
    parts = F.transform(F.col("_tagged"), lambda t: F.split(t, regex_escape(sep), -1))
    all_two = F.forall("_parts", lambda p: F.size(p) == 2)
    blank = F.array(F.struct(F.lit("").alias("type"), F.lit("").alias("shares")))
    pairs = F.transform("_parts", lambda p: F.struct(F.get(p, 0).alias("type"), F.get(p, 1).alias("shares")))
    blanks = F.transform("_parts", lambda p: F.struct(F.lit("").alias("type"), F.lit("").alias("shares")))
    tagged_records = records.select(*keys, F.when(F.col("error").isNull(), tagged).alias("_tagged")).withColumn("_parts", parts)
    rows = F.when(F.size("_parts") == 0, blank).when(all_two, pairs).when(F.col("_parts").isNotNull(), blanks)
    return (explode_items(tagged_records, keys, rows, "txn_pos", "t")
            .select(*keys, F.col("txn_pos").cast("int").alias("txn_pos"), "t.type", "t.shares"))


def project_transactions(exploded: DataFrame, keys: Sequence[str] = ("page_id",)) -> DataFrame:
    """Rename and type exploded fields into the stored transaction columns.

    Unparseable dates and numbers become NULL; codes and sections pass unchanged.
    """
    keys = [k for k in keys if k not in ("txn_pos", "url")]
    return exploded.select(
        *keys, "txn_pos",
        F.try_to_date(F.col("published"), "yyyy-MM-dd").alias("date"),
        F.col("symbol"),
        plain_decimal("shares").alias("number_of_shares"),
        F.col("code").alias("acquired_or_disposed"),
        plain_decimal("price").alias("transaction_share_price"),
        plain_decimal("owned").alias("shares_owned_following_transaction"),
        F.col("url"),
        F.col("section").alias("common_stock_or_derivative"),
    )
