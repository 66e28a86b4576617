"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, and texts that share most of their word shingles differ in few of them. The bits
are cut into blocks. Two fingerprints that differ in at most ``distance`` bits agree in all but that many
blocks, so each fingerprint is listed under every choice of that many fewer blocks, and close ones meet in a list.

Equal fingerprints form one class first, so thousands of copies are one entry of a list. The members of a list are
compared with its first one. Only lists with members that are not close to it are compared in full, in tiles of
bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insiderscan.llm.components import connected_components
from insiderscan.llm.storage import stored

SEED = 42


def fingerprint(text: str | None, width: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text of fewer than ``width`` words
    has one shingle, the whole sequence; one without words has the fingerprint 0. A bit is set if it is set in more
    than half of the shingles' hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    total = len(words) - width + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, total)
    counts = np.zeros(64, np.int64)
    for start in range(0, total, 1 << 14):
        part = hashes[start:start + (1 << 14)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total).view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = np.array([fingerprint(x.as_py()) for x in batch.column(1)], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks)], ["doc_id", "mark"])


def block_masks(distance: int, blocks: int) -> list[int]:
    """Masks, as signed longs, of every choice of ``blocks - distance`` blocks of a fingerprint."""
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    each = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in map(sum, combinations(each, blocks - distance))]


def near_duplicates(docs: DataFrame, distance: int = 3, blocks: int = 6, tile_rows: int = 1024) -> DataFrame:
    """One row per document with its fingerprint and its component of near duplicates.

    Reads ``doc_id`` (long) and ``text`` of ``docs`` and ignores all other columns. Returns ``doc_id``,
    ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest document id that links reach, itself
    included. Fingerprints that differ in at most ``distance`` bits link their documents; null, empty and blank texts
    have the fingerprint 0 and link like any other. Rows without an id are left out; of rows that repeat an id, the one
    with the smallest fingerprint as a signed number counts. More ``blocks`` make shorter lists but more of them;
    there must be more than ``distance``. ``tile_rows`` bounds how many fingerprints are compared in one step.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    marked = stored(texts.mapInArrow(_fingerprints, "doc_id long, mark long").groupBy("doc_id").agg(F.min("mark").alias("mark")),
                    "fingerprints")
    classes = marked.groupBy("mark").agg(F.min("doc_id").alias("node"))
    lists = stored(_lists(classes, block_masks(distance, blocks)), "fingerprint-lists")

    near = F.bit_count(F.col("mark").bitwiseXOR(F.col("first.mark"))) <= distance
    links = lists.where(near & (F.col("node") != F.col("first.node"))).select(F.col("node").alias("a"), F.col("first.node").alias("b"))
    roots = connected_components(links.unionAll(_links_within(lists, near, distance, tile_rows)))
    placed = classes.join(roots, "node", "left").select("mark", F.coalesce("root", "node").alias("component_id"))
    return marked.join(placed, "mark").select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def _lists(classes: DataFrame, masks: list[int]) -> DataFrame:
    """Lists of at least two fingerprints that agree in a choice of blocks: ``list, node, mark, first``."""
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("mark").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    entries = classes.select("node", "mark", F.explode(keys).alias("list"))
    shared = (entries.groupBy("list").agg(F.count("*").alias("members"), F.min(F.struct("node", "mark")).alias("first"))
              .where("members > 1"))
    # Far more lists than the size of the stored fingerprints lets Spark expect, so neither side may be sent to all tasks.
    return entries.join(shared.hint("merge"), "list").select("list", "members", "node", "mark", "first")


def _links_within(lists: DataFrame, near: Column, distance: int, tile_rows: int) -> DataFrame:
    """Links within the lists of three fingerprints or more that are not all close to the first one.

    A list is cut into parts, and each two parts meet in one group of about ``2 * tile_rows`` fingerprints.
    """
    loose = (lists.where((F.col("members") > 2) & ~near).groupBy("list").agg(F.first("members").alias("members"))
             .select("list", F.ceil(F.col("members") / tile_rows).cast("int").alias("parts")))
    tiled = (lists.select("list", "node", "mark").join(loose.hint("merge"), "list")
             .withColumn("part", F.pmod(F.xxhash64("mark"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(F.xxhash64("list", F.least("part", "other"), F.greatest("part", "other")).alias("tile"), "node", "mark"))
    return tiled.groupBy("tile").applyInArrow(lambda tile: _links_in(tile, distance), "a long, b long")


def _links_in(tile: pa.Table, distance: int) -> pa.Table:
    """Link each fingerprint of a tile to the first one of its component in the tile."""
    nodes, marks = tile["node"].to_numpy(), tile["mark"].to_numpy().view(np.uint64)
    near = np.bitwise_count(marks[:, None] ^ marks[None, :]) <= distance
    first = np.full(len(nodes), -1)
    for i in range(len(nodes)):
        new = np.array([i]) if first[i] < 0 else np.zeros(0, int)
        while len(new):
            first[new] = i
            new = np.flatnonzero(near[new].any(axis=0) & (first < 0))
    other = first != np.arange(len(nodes))
    return pa.table({"a": nodes[other], "b": nodes[first[other]]})
