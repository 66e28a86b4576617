"""Near-duplicate documents by bottom-k sketches of word shingles.

Two texts are linked when the Jaccard similarity of their sets of five-word shingles reaches a
threshold. One hash function gives each shingle a number, and a text's sketch holds its smallest ones.
Inverted lists from sketch values to texts bring similar texts together, an estimate from the union of
two sketches drops most other pairs, and the full sets decide.

Large groups need care. Texts with equal sets form one class first, so thousands of exact copies are one
entry in a list. A text enters only the lists of its rarest values, which keeps apart texts that merely
share a common passage. Each list is then compared with one central member; only lists whose members
still lie in different components are compared in full, in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insiderscan.llm import hashing
from insiderscan.llm.components import connected_components
from insiderscan.llm.storage import stored

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text of fewer than
    ``width`` words has one shingle, the whole sequence; one without words has none.
    """
    data = _LOWER[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    edges = np.flatnonzero(np.diff(_SPACES[data], prepend=True, append=True))
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    words = hashing.PrefixHash(data).spans(starts, ends)
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = hashing.mix(total + words[i:len(words) - width + 1 + i])
    return np.unique(total)


def near_duplicates(docs: DataFrame, threshold: float = 0.85, width: int = 5, sketch_size: int = 48,
                    block_rows: int = 1024, filter_bits: int = 1 << 24) -> DataFrame:
    """One row per document with its component of near duplicates.

    Reads ``doc_id`` (long) and ``text`` of ``docs`` and ignores all other columns. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest document id that links reach, itself included) and
    ``kept`` (true for that document). A null, empty or blank text has an empty set and no links. Rows
    without an id are left out; rows that repeat an id count as copies of one document, which keeps its
    largest set. ``block_rows`` bounds how many texts of one list are compared at a time, or
    fewer where they average over 1,000 shingles, and ``filter_bits`` the size of the filter sent to executors.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    sketched = stored(texts.mapInArrow(
        lambda batches: _sketches(batches, width, sketch_size),
        "doc_id long, n_shingles long, set_key binary, sketch array<long>"), "sketches")
    classes = (sketched.where("n_shingles > 0").groupBy("set_key")
               .agg(F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")))
    lists = stored(_lists(classes, threshold, sketch_size), "inverted-lists")
    sets = stored(_sets_of(texts, lists.select("doc").distinct(), width, filter_bits), "shingle-sets")

    first = stored(_confirmed(_pairs_with_centre(lists, threshold), sets, threshold, sketch_size), "links")
    roots = connected_components(first)
    rest = stored(_links_across(lists, roots, sets, threshold, sketch_size, block_rows), "links")
    copies = sketched.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("a"))
    copies = (sketched.where("n_shingles > 0").select("set_key", F.col("doc_id").alias("b")).join(copies, "set_key")
              .select("a", "b").where("a <> b"))
    found = connected_components(first.unionByName(rest).unionByName(copies))
    return (sketched.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
            .join(found.select(F.col("node").alias("doc_id"), "root"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("doc_id")))


def keep_one(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with one row of each group that ``near_duplicates`` found; rows without an id all stay."""
    rest = docs.join(found.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti")
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where(F.col("count") > 1).select("doc_id").checkpoint()
    if repeated.isEmpty():
        return rest.select(docs.columns)
    once = rest.join(repeated, "doc_id", "left_anti")
    return once.unionByName(rest.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def _sketches(batches: Iterator[pa.RecordBatch], width: int, size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(x.as_py(), width) for x in batch.column(1)]
        yield pa.RecordBatch.from_arrays([
            batch.column(0),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            pa.array([s[:size].view(np.int64) for s in sets], pa.list_(pa.int64())),
        ], ["doc_id", "n_shingles", "set_key", "sketch"])


def shared_at_least(size: int, threshold: float, sketch_size: int) -> int:
    """How many sketch values two linked texts share, for a text of ``size`` shingles.

    Exact while both whole sets fit their sketches. Otherwise five standard deviations below the
    expected number, which a linked pair misses less than once in a million times.
    """
    if size <= threshold * sketch_size:
        return math.ceil(threshold * size - 1e-9)
    kept = min(size, sketch_size)
    return max(1, math.floor(threshold * kept - 5 * math.sqrt(threshold * (1 - threshold) * kept)))


def _lists(classes: DataFrame, threshold: float, sketch_size: int) -> DataFrame:
    """Inverted lists ``(value, doc, n, own)``; ``own`` counts sketch values that no other text has.

    Two texts that share at least s of their k sketch values also share one of the k - s + 1 rarest of
    each, whatever the order, as long as it is the same for both. Values that occur once fill places
    there but need no list.
    """
    values = classes.select("doc", "n", F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("df")).where("df > 1")
    kept = F.least("n", F.lit(sketch_size))
    needed = F.element_at(F.array(*[F.lit(shared_at_least(n, threshold, sketch_size))
                                    for n in range(1, sketch_size + 1)]), kept.cast("int"))
    ranked = (values.join(common, "value").groupBy("doc", "n")
              .agg(F.sort_array(F.collect_list(F.struct("df", "value"))).alias("shared"))
              .withColumn("own", kept - F.size("shared"))
              .withColumn("places", (kept - needed + 1 - F.col("own")).cast("int"))
              .where("places > 0"))
    return (ranked.select("doc", "n", "own", F.explode(F.slice("shared", F.lit(1), F.col("places"))).alias("x"))
            .select("x.value", "doc", "n", "own"))


def _sets_of(texts: DataFrame, wanted: DataFrame, width: int, filter_bits: int) -> DataFrame:
    """Full shingle sets ``(doc, shingles)`` of the ``wanted`` documents.

    A bitmap of fixed size tells the tasks that read the texts which ones may be wanted, so the texts
    themselves aren't shuffled. Ids that share a bit with a wanted one are dropped by the join after it.
    """
    words = filter_bits // 64
    place = F.pmod(F.xxhash64("doc"), F.lit(filter_bits))
    rows = (wanted.select(place.alias("p")).groupBy((F.col("p") / 64).cast("int").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(p % 64 as int))")).alias("bits")).toPandas())
    bitmap = np.zeros(words, np.int64)
    bitmap[rows["word"].to_numpy(int)] = rows["bits"].to_numpy(np.int64)
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((shared.value[p // 64] >> (p % 64)) & 1 == 1))
            for i in range(0, batch.num_rows, 512):
                part = batch.slice(i, 512)
                found = [shingle_set(x.as_py(), width).tobytes() for x in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.binary())], ["doc", "shingles"])

    read = texts.select(F.col("doc_id").alias("doc"), "text").withColumn("p", place)
    found = read.mapInArrow(sets, "doc long, shingles binary").join(wanted, "doc", "left_semi")
    return found.groupBy("doc").agg(F.max_by("shingles", F.length("shingles")).alias("shingles"))


def _alike_in_size(a: Column, b: Column, threshold: float) -> Column:
    return F.least(a, b) >= F.greatest(a, b) * (threshold - 1e-9)


def _pairs_with_centre(lists: DataFrame, threshold: float) -> DataFrame:
    """Pair each member of a list with its central one, which has the fewest values of its own."""
    centre = lists.groupBy("value").agg(F.min(F.struct("own", "doc", "n")).alias("c"))
    return (lists.join(centre, "value").where(F.col("doc") != F.col("c.doc"))
            .where(_alike_in_size(F.col("n"), F.col("c.n"), threshold))
            .select(F.least("doc", "c.doc").alias("a"), F.greatest("doc", "c.doc").alias("b")).distinct())


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float, sketch_size: int) -> DataFrame:
    """Those ``(a, b)`` whose full sets are similar enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [similar(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64),
                            threshold, sketch_size) for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return (pairs.join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("of_b")), "b")
            .select("a", "b", "of_a", "of_b").mapInArrow(check, "a long, b long"))


def similar(x: np.ndarray, y: np.ndarray, threshold: float, sketch_size: int) -> bool:
    """Whether two sorted sets reach the threshold: estimated from their union's sketch, then exact."""
    union = np.union1d(x[:sketch_size], y[:sketch_size])[:sketch_size]
    both = np.intersect1d(x[:sketch_size], y[:sketch_size], assume_unique=True)
    if np.isin(union, both, assume_unique=True).sum() < shared_at_least(len(union), threshold, len(union)):
        return False
    common = len(np.intersect1d(x, y, assume_unique=True))
    return reaches(common, len(x), len(y), threshold)


def reaches(common, size_a, size_b, threshold: float):
    """Exact test of the Jaccard similarity, for a threshold in whole thousandths."""
    return 1000 * common >= round(1000 * threshold) * (size_a + size_b - common)


def _links_across(lists: DataFrame, roots: DataFrame, sets: DataFrame, threshold: float, sketch_size: int,
                  block_rows: int) -> DataFrame:
    """Links between texts of one list that are still in different components.

    A list is cut into blocks, and each two blocks meet in one group of at most ``2 * block_rows`` sets.
    Of the links found there, only those that join two components are returned.
    """
    placed = (lists.join(roots.select(F.col("node").alias("doc"), "root"), "doc", "left")
              .select("value", "doc", "n", F.coalesce("root", "doc").alias("root")))
    size = F.greatest(F.count("*"), F.sum("n") / 1000)
    mixed = (placed.groupBy("value").agg(F.count("*").alias("members"), size.alias("size"), F.min("root").alias("low"), F.max("root").alias("high"))
             .where("members > 2 and low <> high")
             .select("value", F.ceil(F.col("size") / block_rows).cast("int").alias("blocks")))
    tiled = (placed.join(mixed, "value")
             .withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("value", F.least("block", "other"), F.greatest("block", "other")).alias("tile"),
                     "doc", "root"))
    groups = tiled.join(sets, "doc").select("tile", "doc", "root", "shingles")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, components, members in _groups(batches):
            found = spanning_links(docs, components, members, threshold, sketch_size)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    return groups.repartition("tile").sortWithinPartitions("tile").mapInArrow(links, "a long, b long").distinct()


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, list]]:
    """Runs of equal tiles in sorted batches."""
    tile, docs, roots, members = None, [], [], []
    for batch in batches:
        for t, doc, root, shingles in zip(*(c.to_pylist() for c in batch.columns)):
            if t != tile:
                if len(docs) > 1:
                    yield docs, roots, members
                tile, docs, roots, members = t, [], [], []
            docs.append(doc)
            roots.append(root)
            members.append(np.frombuffer(shingles, np.uint64))
    if len(docs) > 1:
        yield docs, roots, members


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, from a table of which set holds which shared value."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(count > 1) - 1
    shared = (count > 1)[column]
    total = np.zeros((len(sets), len(sets)), np.float32)
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
        i, j = np.searchsorted(column, (low, low + 4096))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[owner[i:j], column[i:j] - low] = 1
        total += holds @ holds.T
    return total


def spanning_links(docs: list[int], roots: list[int], sets: list[np.ndarray], threshold: float,
                   sketch_size: int) -> list[tuple[int, int]]:
    """Links among the given sets that join different components, without those that others imply."""
    if len(set(roots)) < 2:
        return []
    parent = {r: r for r in roots}

    def top(x):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    sketches = [s[:sketch_size] for s in sets]
    kept = np.array([len(s) for s in sketches])
    least = np.array([shared_at_least(len(s), threshold, sketch_size) for s in sets])
    near = _overlaps(sketches) >= np.minimum(least[:, None], least[None, :])
    group = np.unique(roots, return_inverse=True)[1]
    near &= (group[:, None] != group[None, :]) & (kept[:, None] > 0)
    rows = np.flatnonzero(near.any(axis=1))
    if not len(rows):
        return []
    sizes = np.array([len(sets[i]) for i in rows])
    common = _overlaps([sets[i] for i in rows]).astype(np.int64)
    good = reaches(common, sizes[:, None], sizes[None, :], threshold) & near[np.ix_(rows, rows)]
    found = []
    for i, j in zip(*np.nonzero(np.triu(good, 1))):
        a, b = docs[rows[i]], docs[rows[j]]
        x, y = top(roots[rows[i]]), top(roots[rows[j]])
        if x != y:
            parent[max(x, y)] = min(x, y)
            found.append((min(a, b), max(a, b)))
    return found
