"""Batches of tokenized texts of like length, with the least padding.

Dynamic programming over the histogram of all lengths chooses the bucket boundaries that leave the fewest padding
tokens. Within a bucket, texts fill batches up to a token budget.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from insiderscan.llm.storage import stored

#: How texts are cut before byte pairs are merged, as the vocabularies expect it.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART = 1 << 16


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ids by their bytes, from a file of lines with base64 bytes and id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Byte-pair encoding without control tokens, so any text is plain text."""
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


def tokenize(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``tokens`` (array of ids) of every row's whole text; they decode to the exact text.

    Reads ``doc_id`` and ``text`` and ignores other columns. A null or empty text has no tokens. Long texts are encoded
    in parts of 65,536 characters, as the splitting pattern fails on white space of millions of characters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                parts, sizes = [np.zeros(0, np.int32)], [0]
                for text in rows.column(1).to_pylist():
                    own = [np.array(encoder.encode_ordinary(text[at:at + PART]), np.int32) for at in range(0, len(text), PART)]
                    parts += own
                    sizes.append(sum(map(len, own)))
                tokens = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate(parts)))
                yield pa.RecordBatch.from_arrays([rows.column(0), tokens], ["doc_id", "tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, tokens array<int>")


def best_boundaries(histogram: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length ranges with the least total padding.

    ``histogram[n]`` counts texts of length n. Each text is padded to the bound of its range.
    """
    lengths = np.flatnonzero(histogram)
    lengths = lengths[lengths > 0]
    if not len(lengths):
        return []
    texts = np.concatenate([[0], np.cumsum(histogram[lengths])]).astype(float)
    cost, cuts = lengths * texts[1:], []  # padded size with one bucket; the sum of lengths is the same for all choices
    for _ in range(min(buckets, len(lengths)) - 1):
        # A last bucket from i to j costs bound j for each text after i.
        options = cost[None, :] + lengths[:, None] * (texts[1:, None] - texts[None, 1:])
        options[np.triu_indices(len(lengths))] = np.inf
        cuts.append(options.argmin(axis=1))
        cost = np.minimum(cost, options.min(axis=1))
        cuts[-1][cost < options.min(axis=1)] = -1  # fewer buckets do as well
    at, bounds = len(lengths) - 1, [int(lengths[-1])]
    for cut in reversed(cuts):
        if cut[at] >= 0:
            at = cut[at]
            bounds.append(int(lengths[at]))
    return sorted(bounds)


def pack(tokenized: DataFrame, longest: int = 2048, buckets: int = 16, budget: int = 1 << 16,
         rows_per_shard: int = 20_000) -> DataFrame:
    """Place every text in a batch: ``doc_id, piece, start, length, padded_length, batch, slot, tokens``.

    Reads ``doc_id`` and ``tokens`` (array of int). A text with more than ``longest`` tokens is cut into pieces of that
    size and a rest, so nothing is lost; one whose tokens are null or empty has a row with length 0 and no batch. A batch
    holds pieces of one bucket, to be padded to ``padded_length``, and at most ``budget`` tokens with padding; only the
    last batch of a bucket may have room left. A bucket's batches are numbered from 0. Repeated rows are placed each.
    Places are counted in shards of about ``rows_per_shard`` rows, so a length that most texts share is spread over many
    tasks.
    """
    budget = max(budget, longest)
    tokens = F.coalesce("tokens", F.array().cast("array<int>"))
    last = F.floor(F.greatest(F.lit(0), F.size(tokens) - 1) / longest).cast("int")
    cut = F.when(last == 0, F.array(F.struct(F.lit(0).alias("piece"), tokens.alias("tokens")))).otherwise(  # most texts need no copy
        F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(i.alias("piece"), F.slice(tokens, i * longest + 1, longest).alias("tokens"))))
    pieces = stored(tokenized.select("doc_id", F.inline(cut)).withColumn("length", F.size("tokens")), "pieces")
    # At most ``longest`` rows.
    counts = pieces.groupBy("length").count().toPandas()
    histogram = np.zeros(longest + 1, np.int64)
    histogram[counts["length"].to_numpy(int)] = counts["count"].to_numpy(int)
    padded = F.lit(0)
    for bound in reversed(best_boundaries(histogram, buckets)):
        padded = F.when(F.col("length") <= bound, bound).otherwise(padded)

    shards = int(histogram.sum()) // rows_per_shard + 1
    placed = (pieces.withColumn("padded_length", F.when(F.col("length") > 0, padded).otherwise(0))
              .withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)).cast("int")))
    sizes = placed.groupBy("padded_length", "shard").count()
    before = F.sum("count").over(Window.partitionBy("padded_length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("padded_length", "shard", F.coalesce(before, F.lit(0)).alias("offset"))
    order = Window.partitionBy("padded_length", "shard").orderBy("length", "doc_id", "piece")
    # The join has the window's keys, so tokens are shuffled once.
    ranked = placed.withColumn("place", F.row_number().over(order)).join(offsets, ["padded_length", "shard"])
    full, place = F.col("length") > 0, F.col("offset") + F.col("place") - 1
    room = F.floor(F.lit(budget) / F.greatest(F.lit(1), F.col("padded_length")))
    return ranked.select("doc_id", "piece", (F.col("piece").cast("long") * longest).alias("start"), "length",
                         F.when(full, F.col("padded_length")).alias("padded_length"), F.when(full, F.floor(place / room)).alias("batch"),
                         F.when(full, place % room).cast("int").alias("slot"), "tokens")
