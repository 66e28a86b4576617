"""Exact top-k search by inner product over integer vectors.

Every query meets every candidate, in tiles of bounded size. Within a tile each coordinate is a term whose postings
name the candidates that hold it. Term by term, a block of queries scatters its weights times the postings into dense
arrays of scores. The best of each tile are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quantized(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of each component; null for a null vector or one with a null or non-finite component."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def top_products(candidates: DataFrame, queries: DataFrame, k: int = 20, tile_rows: int = 1 << 14,
                 tile_queries: int = 1 << 12) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` (long) and ``weights`` (array of long). Rows with a null in either take no part,
    and a query never finds its own id. Ties go to the smaller ``vec_id``; a query with fewer candidates gets all.
    Shorter vectors count as padded with zeros. Rows that repeat an id count as one, with the smallest vector.
    """
    def clean(rows: DataFrame) -> DataFrame:
        return (rows.select("vec_id", "weights").where("vec_id is not null and weights is not null")
                .groupBy("vec_id").agg(F.min("weights").alias("weights")).checkpoint())

    candidates, queries = clean(candidates), clean(queries)
    down, across = (max(1, -(-rows.count() // size)) for rows, size in ((candidates, tile_rows), (queries, tile_queries)))

    def tiled(rows: DataFrame, own: int, other: int, by_row: bool) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.lit(own))
        rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(other - 1))))
        tile = place * across + F.col("other") if by_row else F.col("other") * across + place
        return rows.select(tile.cast("long").alias("tile"), "vec_id", "weights")

    found = (tiled(candidates, down, across, True).groupBy("tile")
             .cogroup(tiled(queries, across, down, False).groupBy("tile"))
             .applyInArrow(lambda left, right: _best_in_tile(left, right, k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column as one matrix, padded with zeros."""
    out = np.zeros((len(column), width), np.int64)
    rows = column.combine_chunks()
    lengths = np.diff(rows.offsets.to_numpy())
    flat = rows.flatten().fill_null(0).to_numpy(zero_copy_only=False)
    out[np.arange(width)[None, :] < lengths[:, None]] = flat
    return out


def _best_in_tile(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    ids, own = candidates["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(ids) and len(own):
        width = max(max((len(x) for x in t["weights"]), default=0) for t in (candidates, queries))
        postings, weights = _matrix(candidates["weights"], width).T, _matrix(queries["weights"], width)
        largest = float(np.abs(postings).max(initial=0)) * float(np.abs(weights).max(initial=0)) * width
        kind = np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64  # all exact
        weights = weights.astype(kind)
        terms = [(t, at, postings[t, at].astype(kind)[:, None]) for t, at in enumerate(map(np.flatnonzero, postings)) if len(at)]
        for start in range(0, len(own), 64):
            part = weights[start:start + 64]
            scores = np.zeros((len(ids), len(part)), kind)  # a candidate's scores lie together, so each posting is one short run
            for term, at, values in terms:
                if part[:, term].any():
                    scores[at] += values * part[:, term]
            for query, row in zip(own[start:start + 64], np.ascontiguousarray(scores.T)):
                found.append(select_best(query, ids, row, k))
    columns = [np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else ((), (), ()))]
    return pa.table([pa.array(c.astype(np.int64)) for c in columns], ["query_id", "vec_id", "score"])


def select_best(query: int, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest scores but the query's own, ties to the smaller id."""
    if len(ids) > k + 1:  # one more, as the query itself may be among them
        at = np.flatnonzero(scores >= np.partition(scores, -k - 1)[-k - 1])
        ids, scores = ids[at], scores[at]
    other = ids != query
    ids, scores = ids[other], scores[other]
    best = np.lexsort((ids, -scores))[:k]
    return np.full(len(best), query), ids[best], scores[best]
