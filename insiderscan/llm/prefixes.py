"""A trie of conversation prefixes: which conversations start alike, and what a shared cache of prefixes saves.

Each prefix of a conversation has a digest. A count-min sketch of all digests screens them: where its estimate is one,
no other conversation has that prefix, so the rest of the conversation is a chain of its own, and its nodes are written
where they are read. Only prefixes that may be shared are shuffled and grouped exactly.

Each node belongs to its smallest member. The nodes below a node are then those that its members own below it, so
totals over whole subtrees are sums over members, and the trie is never walked level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insiderscan.llm.storage import stored

_NO_ENDS = hashlib.sha256(b"").hexdigest()
_FLAT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, counters: int = 1 << 24) -> DataFrame:
    """One row per distinct prefix of the conversations, from the root, which has no turns.

    Reads ``conv_id`` (long), ``turn``, ``role`` and ``text`` of ``turns``; ``conversations`` may name further ``conv_id``
    without turns. Turns are ordered by ``turn``, null first, then role and a hash of the text; null roles and texts
    are empty. Rows without a ``conv_id`` are left out. Without any conversation there is no row.

    Returns ``conv_id``, the smallest member; ``depth``, the number of turns; ``parent_conv_id``, that of the node one turn
    shorter; ``n_convs``, the conversations that start so; ``n_children``; ``n_leaves``, the childless nodes in its subtree,
    itself included; ``saved_tokens``, summed over its subtree, the bytes of a node's last text times its further members;
    ``ends_sha256``, of the comma-joined ids, ascending, of the conversations that end there.

    ``counters`` is the length of each of the sketch's two rows. Tasks get two bits of it at most per counter. If prefixes
    far outnumber it, more of them are grouped exactly than need be; results stay the same.
    """
    prefixes = stored(_prefixes(turns), "prefixes")
    ids = prefixes.where("pos = 1").select("conv_id")
    turnless = ids.limit(0) if conversations is None else (
        conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        .join(ids, "conv_id", "left_anti"))
    turnless = stored(turnless, "turnless")
    first = F.lit(ids.unionAll(turnless).agg(F.min("conv_id")).first()[0]).cast("long")

    may_share = _screen(prefixes, counters)
    screened = prefixes.select(
        "conv_id", "pos", "bytes", "a", "b", "last", "last_after", may_share("a", "b").alias("shared"),
        (F.col("pos").__gt__(1) & may_share(F.coalesce("a_before", F.lit(0)), F.coalesce("b_before", F.lit(0)))).alias("shared_before"),
        (~F.col("last") & ~may_share(F.coalesce("a_after", F.lit(0)), F.coalesce("b_after", F.lit(0)))).alias("alone_after"))
    tails = screened.where("not shared and not shared_before")
    own = _alone("conv_id", "pos", F.when(F.col("pos") == 1, first).otherwise(F.col("conv_id")), "last")

    shared = stored(_with_owners(screened.where("shared"), first), "shared-prefixes")
    heads = shared.where("alone_after").select(*_alone("conv_id", F.col("pos") + 1, F.col("owner"), "last_after"))
    top = [F.lit(0).cast("long").alias(c) for c in ("a", "b")]
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    below_root = (shared.where("pos = 1").select(*top, "conv_id", F.when(F.col("own"), 1).otherwise(0).alias("child"), "leaf", "saved")
                  .unionAll(tails.where("pos = 1").select(*top, "conv_id", one, one, zero))
                  .unionAll(turnless.select(*top, "conv_id", zero, zero, zero)))
    members = (shared.select("a", "b", "conv_id", "pos", "parent", "child", "leaf", "saved")
               .unionAll(below_root.select("a", "b", "conv_id", zero, F.lit(None).cast("long"), "child", "leaf", "saved")))
    ends = shared.where("last").select("a", "b", "conv_id").unionAll(turnless.select(*top, "conv_id"))
    grouped = (members.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.min("pos").alias("depth"), F.min_by("parent", "conv_id").alias("parent_conv_id"),
        F.count("*").alias("n_convs"), F.sum("child").alias("n_children"),
        F.greatest(F.sum("leaf"), one).alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
        .join(_end_digests(ends), ["a", "b"], "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS))).select(_FLAT))
    return grouped.unionAll(heads).unionAll(tails.select(*own))


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each prefix with a digest of 128 bits (``a, b``), those of its neighbours, and whether they end the conversation."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.xxhash64(role, text).alias("x"),
                        F.xxhash64(F.lit(1), text, role).alias("y"), F.octet_length(text).cast("long").alias("bytes"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "x", "y")
    numbered = said.where("conv_id is not null").withColumn("pos", F.row_number().over(order).cast("long"))
    so_far = Window.partitionBy("conv_id").orderBy("pos")
    digests = numbered.select("conv_id", "pos", "bytes", F.bit_xor(F.xxhash64("pos", "x", "y")).over(so_far).alias("a"),
                              F.bit_xor(F.xxhash64("y", "x", "pos")).over(so_far).alias("b"))
    return digests.select(
        "*", *[F.lag(c).over(so_far).alias(f"{c}_before") for c in "ab"], *[F.lead(c).over(so_far).alias(f"{c}_after") for c in "ab"],
        F.lead("pos").over(so_far).isNull().alias("last"), F.lead("pos", 2).over(so_far).isNull().alias("last_after"))


def _screen(prefixes: DataFrame, counters: int):
    """A function of a digest's halves: whether a count-min sketch estimates more than one such prefix.

    The estimate is the least of a digest's counters, one in each row. So a bit per counter, for more than one, will do.
    """
    cells = F.explode(F.array(F.pmod("a", F.lit(counters)), F.pmod("b", F.lit(counters)) + counters))
    many = prefixes.select(cells.alias("cell")).groupBy("cell").count().where(F.col("count") > 1)
    words = (many.groupBy(F.shiftright("cell", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 as int))")).alias("bits")).toPandas())
    bits = np.zeros(2 * counters // 64 + 1, np.int64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    sent = prefixes.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def may_share(a: pd.Series, b: pd.Series) -> pd.Series:
        cells = a.to_numpy() % counters, b.to_numpy() % counters + counters
        above_one = [(sent.value[c >> 6] >> (c & 63)) & 1 == 1 for c in cells]
        return pd.Series(above_one[0] & above_one[1])

    return may_share


def _alone(conv_id: str, depth: Column | str, parent: Column, last: str) -> list[Column]:
    """The node of a prefix that a single conversation has."""
    depth = F.col(depth) if isinstance(depth, str) else depth
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    values = [F.col(conv_id), depth, parent, one, F.when(F.col(last), zero).otherwise(one), one, zero,
              F.when(F.col(last), F.sha2(F.col(conv_id).cast("string"), 256)).otherwise(F.lit(_NO_ENDS))]
    return [v.alias(name) for v, name in zip(values, _FLAT)]


def _with_owners(shared: DataFrame, first: Column) -> DataFrame:
    """Possibly shared prefixes of each conversation with what the conversation adds to the totals of their nodes.

    ``owner`` is the node's smallest member, ``parent`` that of the node above. ``child``, ``leaf`` and ``saved`` count what the
    conversation owns below the node: the next node, a childless one, and saved bytes.
    """
    nodes = shared.groupBy("a", "b").agg(F.min("conv_id").alias("owner"), F.count("*").alias("members"),
                                         F.max(~F.col("last")).alias("longer"))
    rows = shared.join(nodes, ["a", "b"]).withColumn("own", F.col("owner") == F.col("conv_id"))
    up = Window.partitionBy("conv_id").orderBy(F.desc("pos"))
    deepest = F.lag("pos").over(up).isNull()
    leaf = F.when(deepest & (~F.col("last") | (F.col("own") & ~F.col("longer"))), 1).otherwise(0)
    above = F.when(F.col("pos") == 1, first).when(F.lead("pos").over(up) == F.col("pos") - 1, F.lead("owner").over(up)).otherwise(F.col("conv_id"))
    saved = F.when(F.col("own"), (F.col("members") - 1) * F.col("bytes")).otherwise(0)
    rows = rows.select("*", leaf.alias("ends_chain"), above.alias("parent"), saved.alias("saves"),
                       F.when(F.col("alone_after") | (~F.col("last") & F.lag("own").over(up)), 1).otherwise(0).cast("long").alias("child"))
    return rows.select("a", "b", "conv_id", "pos", "last", "last_after", "alone_after", "owner", "own", "parent", "child",
                       F.max("ends_chain").over(up).cast("long").alias("leaf"), F.sum("saves").over(up).alias("saved"))


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids that end at each node.

    Ids are joined in ranges of 65,536, so no list is longer. A hash takes its input in order, so the ranges of
    one node are then read one after another, but never held together.
    """
    ranges = (ends.groupBy("a", "b", F.shiftright("conv_id", 16).alias("part"))
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                if (a, b) == key:
                    state.update(b",")
                else:
                    if key:
                        done.append((*key, state.hexdigest()))
                    key, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["a", "b", "ends_sha256"])
        if key:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*key, state.hexdigest())], ["a", "b", "ends_sha256"])

    ordered = ranges.select("a", "b", "part", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "part")
    return ordered.mapInArrow(digest, "a long, b long, ends_sha256 string")
