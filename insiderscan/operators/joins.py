"""Joins on skewed keys, and intermediate results that cut lineage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insiderscan.session import new_output_path


def materialize(df: DataFrame, label: str = "stage", small: bool = False) -> DataFrame:
    """Write ``df`` under the shared folder and continue from what was written.

    One job computes and writes the rows, which cuts lineage: a lost executor
    never recomputes upstream work. Large data is written as compressed Parquet
    (exact row counts come from file footers); ``small`` data -- a few
    thousand rows -- as a reliable checkpoint, which costs less per write. The
    folder is ``spark.checkpoint.dir``.
    """
    if small:
        return df.checkpoint(eager=True)
    path = new_output_path(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner", large: bool = False) -> DataFrame:
    """Equi-join that keeps the left side's column order, followed by the right side's other columns.

    One issuer can hold a large share of all rows. Spark broadcasts the right side when its measured size
    is below ``spark.sql.autoBroadcastJoinThreshold``; otherwise adaptive execution splits the shuffle
    partitions that a hot key makes too large. No key is copied unless its partition is measured as skewed.

    Set ``large`` where the right side grows with the data. Spark judges stored tables by their compressed files, and would
    take one for small that fills the memory of every task once it is unpacked.
    """
    on = list(on)
    only_left = how.removeprefix("left").strip("_") in ("semi", "anti")
    order = list(left.columns) + ([] if only_left else [c for c in right.columns if c not in on])
    return left.join(right.hint("merge") if large else right, on=on, how=how).select(*order)


def mark_probable(rows: DataFrame, keys: DataFrame, on: str, words: int = 1 << 20) -> DataFrame:
    """``rows`` with ``_probable``: whether ``on`` is probably among ``keys``. It always is for those that are.

    The keys are packed into a Bloom filter of at most ``words`` words of 64 bits, of which each key sets up to three in
    one word. However many keys there are, the filter is small enough to broadcast, so ``rows`` stay in their scan splits.
    With five million keys, about one in a hundred other rows is marked; an exact join afterwards settles those.
    """
    key = f"xxhash64(`{on}`)"
    bits = " | ".join(f"shiftleft(1L, cast(shiftright({key}, {at}) & 63 as int))" for at in (0, 6, 12))
    place = f"pmod(shiftright({key}, 18), {words})"
    packed = keys.select(F.expr(place).alias("_word"), F.expr(bits).alias("_key")).groupBy("_word").agg(F.bit_or("_key").alias("_bits"))
    marked = rows.join(F.broadcast(packed), F.expr(place) == F.col("_word"), "left")
    return marked.select(*rows.columns, F.expr(f"coalesce((_bits & ({bits})) = ({bits}), false)").alias("_probable"))


def probable_matches(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Those ``rows`` whose ``on`` is probably among ``keys``: none that is gets lost, few others stay.

    For rows too wide to shuffle, before costly work on each.
    """
    return mark_probable(rows, keys, on).where("_probable").drop("_probable")
