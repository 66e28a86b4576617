"""Ranked lexical search over a length-stratified index.

A document's score depends on how often it holds the asked terms and on its length, through one whole number:
its normaliser. The index groups documents of equal normaliser into strata. Within a stratum, a term's postings
are ordered by frequency, so what an occurrence adds is worked out once per frequency, not per posting. The
highest frequency of each asked term bounds the scores of a whole stratum. For each item the strata are visited from
the highest bound down, until none can hold a better document than those found.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from insiderscan.llm.storage import stored

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
_GAP = re.compile(rb"[^0-9a-z\x80-\xff]")
#: Parts of the normaliser, in hundredths: the share of the length, and the rest.
LENGTH_SHARE, BASE = 25, 75


def term_counts(text: str | None) -> Counter:
    """How often a text holds each term; only A-Z are put in lower case."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    counts: Counter = Counter()
    start = 0
    while start < len(data):  # in pieces, so that a very long text makes no very long list
        gap = _GAP.search(data, start + (1 << 20))
        end = gap.start() if gap else len(data)
        counts.update(_TERM.findall(data, start, end))
        start = end
    return counts


def search(docs: DataFrame, items: DataFrame, k: int = 20, slice_bytes: int = 1 << 18) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id, rank, doc_id, score``.

    Reads ``doc_id`` (long) and ``text`` of ``docs``, ``item_id`` and ``text`` of ``items``, and ignores other columns.
    With N documents that hold a term, L terms in all, and df documents holding a term, its weight is
    floor(1000 ln((2N + 2) / (2 df + 1))). A document of n terms has the normaliser m = 75 + 25 n N div L, and a term that
    it holds tf times adds weight * (10^9 tf div (1000 tf + 12 m)) for each time that the item holds it. Only scores
    above 0 count, equal ones go to the smaller ``doc_id``, and an item with fewer documents gets all. Null and empty
    texts hold no term. Rows without an id are left out; of rows that repeat an item's id, the one with the smallest text counts,
    while rows that repeat a document's id are documents of their own.

    Items are taken in slices of about ``slice_bytes`` of text, which bounds what is sent to the tasks.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    items = items.where("item_id is not null").groupBy("item_id").agg(F.min("text").alias("text"))
    size = items.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0] or 0
    slices = max(1, -(-size // slice_bytes))
    sliced = items.withColumn("slice", F.pmod(F.xxhash64("item_id"), F.lit(slices)))
    found = [_search_slice(docs, sliced.where(F.col("slice") == i).drop("slice"), k) for i in range(slices)]
    best = found[0]
    for part in found[1:]:
        best = best.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _search_slice(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The best documents of each task for the items of one slice."""
    spark = docs.sparkSession
    asked = [(row.item_id, term_counts(row.text)) for row in items.collect()]
    number = {term: i for i, term in enumerate(sorted(set().union(*(counts for _, counts in asked))))}
    shared = spark.sparkContext.broadcast(number)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _counted(batch, shared.value)

    held = stored(docs.mapInArrow(count, "doc_id long, n long, terms array<int>, tfs array<int>").where("n > 0"), "terms")
    n_docs, length = held.agg(F.count("*"), F.sum("n")).first()
    df = np.zeros(len(number), np.int64)
    for term, holders in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[term] = holders
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(x) + 1))) for x in df]
    queries = []
    for _, counts in asked:
        repeats = {number[t]: times for t, times in counts.items() if df[number[t]]}
        queries.append((np.array([*repeats], np.int64), np.array([weight[t] * times for t, times in repeats.items()], np.int64)))
    sent = spark.sparkContext.broadcast(queries)
    n_terms = len(number)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        top = [(none, none)] * len(sent.value)
        for part in _runs(batches):
            index = Strata(part, n_terms)
            top = [index.improve(*query, *so_far, k) for query, so_far in zip(sent.value, top)]
        items = np.repeat(np.arange(len(top)), [len(ids) for ids, _ in top])
        columns = [items, *(np.concatenate([none, *column]) for column in zip(*top))] if top else [none] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    m = F.expr(f"{BASE} + ({LENGTH_SHARE} * n * {n_docs}L) div {max(1, length or 0)}L")
    strata = (held.where(F.size("terms") > 0).select("doc_id", m.alias("m"), "terms", "tfs")
              .repartitionByRange("m", "doc_id").sortWithinPartitions("m"))
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(asked)],
                                  T.StructType([T.StructField("item", T.LongType()), items.schema["item_id"]]))
    return strata.mapInArrow(best, "item long, doc_id long, score long").join(names, "item").select("item_id", "doc_id", "score")


def _counted(batch: pa.RecordBatch, number: dict[bytes, int]) -> pa.RecordBatch:
    """Length of each text in terms, and how often it holds each asked term."""
    lengths, terms, tfs = [], [], []
    for text in batch.column(1):
        counts = term_counts(text.as_py())
        held = counts.keys() & number.keys()
        lengths.append(counts.total())
        terms.append([number[t] for t in held])
        tfs.append([counts[t] for t in held])
    return pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                       pa.array(tfs, pa.list_(pa.int32()))], ["doc_id", "n", "terms", "tfs"])


def _runs(batches: Iterator[pa.RecordBatch], strata: int = 64) -> Iterator[pa.RecordBatch]:
    """Batches sorted by normaliser, cut so that none holds more than so many strata."""
    for batch in batches:
        starts = np.flatnonzero(np.diff(batch.column(1).to_numpy(), prepend=-1))
        for i in range(0, len(starts), strata):
            end = starts[i + strata] if i + strata < len(starts) else batch.num_rows
            yield batch.slice(starts[i], end - starts[i])


class Strata:
    """The index of some documents sorted by normaliser: postings by stratum, term and frequency."""

    def __init__(self, docs: pa.RecordBatch, n_terms: int):
        self.ids, m = docs.column(0).to_numpy(), docs.column(1).to_numpy()
        self.starts = np.append(np.flatnonzero(np.diff(m, prepend=-1)), len(m))
        row = np.repeat(np.arange(len(m)), np.diff(docs.column(2).offsets.to_numpy()))
        terms, tfs = (docs.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
        stratum = np.searchsorted(self.starts, row, "right") - 1
        place = stratum * n_terms + terms
        order = np.lexsort((tfs, place))
        self.rows, place, tfs = row[order], place[order], tfs[order]
        new = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(tfs, prepend=-1) != 0))
        once = 10 ** 9 * tfs[new] // (1000 * tfs[new] + 12 * m[self.rows[new]])
        self.impacts = np.repeat(once, np.diff(np.append(new, len(tfs))))
        size = (len(self.starts) - 1) * n_terms
        self.cuts = np.searchsorted(place, np.arange(size + 1))
        # Impacts grow with the frequency, so the last posting of a term has its highest.
        highest = np.where(np.diff(self.cuts) > 0, np.append(self.impacts, 0)[self.cuts[1:] - 1], 0)
        self.highest, self.n_terms = highest.reshape(-1, n_terms), n_terms

    def improve(self, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, scores: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of these documents and those found so far, given as ids and falling scores."""
        bounds = self.highest[:, terms] @ weights
        for s in np.argsort(-bounds):
            least = scores[-1] if len(scores) == k else 1
            if bounds[s] < least:
                break
            start, end = self.starts[s], self.starts[s + 1]
            total = np.zeros(end - start, np.int64)
            for term, weight in zip(s * self.n_terms + terms, weights):
                low, high = self.cuts[term], self.cuts[term + 1]
                total[self.rows[low:high] - start] += weight * self.impacts[low:high]
            good = np.flatnonzero(total >= least)
            ids, scores = np.concatenate([ids, self.ids[start + good]]), np.concatenate([scores, total[good]])
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
        return ids, scores
