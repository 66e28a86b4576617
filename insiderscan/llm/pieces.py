"""Sampled subword segmentations that decode to the exact text.

All ways to cut a word into known pieces form a lattice. A forward pass sums the probability of every way to reach
each position, and a backward pass draws pieces in proportion to it. Draws depend only on the row's key and the place
in the text, so a segmentation can be reproduced anywhere. Words that occur often share one lattice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insiderscan.llm.hashing import PrefixHash, mix

SPACE = 0x2581  # the mark that stands for a space in pieces
LITERAL = 1 << 21  # added to that character where the text itself has it
SEGMENT = 1 << 21


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file, by id; control pieces are empty."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [("" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i), model.get_score(i))
            for i in range(model.get_piece_size())]


class PieceSampler:
    """Encodes and decodes with a vocabulary of pieces that includes one for each byte.

    With ``ranked``, scores are merge ranks, as in byte-pair models, and a piece's probability falls with its rank as
    Zipf's law has it; else they are log probabilities. Their multiple by ``sharpness`` counts: the larger it is, the
    closer all samples are to the likeliest segmentation.
    """

    def __init__(self, vocabulary: list[tuple[str, float]], sharpness: float = 1.0, ranked: bool = True):
        byte_ids = {f"<0x{b:02X}>": b for b in range(256)}
        self.bytes = np.zeros(256, np.int64)
        self.text, known = [], []
        for i, (piece, score) in enumerate(vocabulary):
            if piece in byte_ids:
                self.bytes[byte_ids[piece]] = i
                self.text.append(bytes([byte_ids[piece]]))
            else:
                self.text.append(piece.replace("▁", " ").encode())
                if piece:
                    known.append((i, piece, -np.log(10 - score) if ranked else score))
        codes = [np.frombuffer(p.encode("utf-32-le"), np.uint32) for _, p, _ in known]
        ends = np.cumsum([len(c) for c in codes])
        sizes = np.array([len(c) for c in codes])
        hashes = PrefixHash(np.concatenate(codes))
        keys = hashes.spans(ends - sizes, ends)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array([i for i, _, _ in known])[order]
        self.logs = sharpness * np.array([s for _, _, s in known])[order]
        self.opens = np.zeros(1 << 22, bool)  # by the first bits of a key: whether a piece may begin so
        for n in range(1, int(sizes.max()) + 1):
            first = (ends - sizes)[sizes >= n]
            self.opens[hashes.spans(first, first + n) >> np.uint64(42)] = True
        self.longest = max(len(c) for c in codes)
        self.single = np.zeros(2 * LITERAL, bool)
        self.single[[int(c[0]) for c in codes if len(c) == 1]] = True

    def encode(self, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
        """One sampled segmentation per text; ``keys`` seeds each."""
        parts, owner, at = [], [], []
        for number, text in enumerate(texts):
            start = 0
            while start < len(text):  # a long text is cut before a space, where no piece ends up on both sides
                end = text.find(" ", start + SEGMENT) if len(text) > start + SEGMENT else -1
                end = len(text) if end < 0 else end
                while 0 < end < len(text) and text[end - 1] == " ":
                    end = text.find(" ", end + len(text[end:]) - len(text[end:].lstrip(" ")))
                    end = len(text) if end < 0 else end
                codes = np.frombuffer(((" " if start == 0 else "") + text[start:end]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
                parts.append(np.where(codes == SPACE, SPACE + LITERAL, np.where(codes == 32, SPACE, codes)))
                owner.append(number)
                at.append(start + (start > 0))
                start = end
        out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in texts]
        held: list[int] = []
        size = 0
        for i in range(len(parts)):
            held.append(i)
            size += len(parts[i])
            if i + 1 == len(parts) or size >= SEGMENT:
                for j, ids in zip(held, self._encode([parts[j] for j in held], keys[[owner[j] for j in held]], np.array([at[j] for j in held]))):
                    out[owner[j]].append(ids)
                held, size = [], 0
        return [np.concatenate(x) for x in out]

    def _encode(self, parts: list[np.ndarray], seeds: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
        symbols = np.concatenate(parts)
        first = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        covered, space = self.single[symbols], symbols == SPACE
        begins = space & ~np.roll(space, 1) | ~covered | ~np.roll(covered, 1)
        begins[first[:-1]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(symbols))
        part = np.searchsorted(first, starts, side="right") - 1
        place = (starts - first[part] + at[part]).astype(np.uint64)
        seeds = mix(seeds[part].astype(np.uint64) + mix(place))

        hashes = PrefixHash(symbols)
        word = covered[starts]
        _, sample, inverse = np.unique(hashes.spans(starts[word], ends[word]), return_index=True, return_inverse=True)
        counts = np.zeros(len(starts), np.int64)
        drawn, owners, steps = [], [], []
        if len(sample):
            draw = self._lattice(hashes, starts[word][sample], ends[word][sample])
            who, node = np.flatnonzero(word), None
            step = 0
            while len(who):
                chance = (mix(seeds[who] + np.uint64(step)) >> np.uint64(11)) * 2.0 ** -53
                ids, node, more = draw(inverse if step == 0 else None, node, chance)
                drawn.append(ids)
                owners.append(who)
                steps.append(np.full(len(who), step))
                counts[who] += 1
                who, node = who[more], node[more]
                step += 1
        bare = np.flatnonzero(~word)
        code = symbols[starts[bare]] & (LITERAL - 1)
        size = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        counts[bare] = size
        offset = np.concatenate([[0], np.cumsum(counts)])
        out = np.zeros(offset[-1], np.int64)
        if drawn:
            out[offset[np.concatenate(owners) + 1] - 1 - np.concatenate(steps)] = np.concatenate(drawn)
        for n in range(1, 5):  # UTF-8 of characters without a piece
            own = size == n
            for i in range(n):
                bits = code[own] >> (6 * (n - 1 - i))
                lead = bits | (0, 0, 0xC0, 0xE0, 0xF0)[n] if i == 0 else bits & 0x3F | 0x80
                out[offset[bare[own]] + i] = self.bytes[lead]
        return np.split(out, offset[np.searchsorted(starts, first[1:-1])])

    def _lattice(self, hashes: PrefixHash, starts: np.ndarray, ends: np.ndarray):
        """Forward pass over the words ``[start, end)``; returns the function that draws the last piece before a node."""
        lengths = ends - starts
        base = np.concatenate([[0], np.cumsum(lengths + 1)])
        row = np.repeat(np.arange(len(starts)), lengths)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        found = []
        for n in range(1, self.longest + 1):
            fits = offset + n <= lengths[row]
            row, offset = row[fits], offset[fits]
            if not len(row):
                break
            left = starts[row] + offset
            key = hashes.spans(left, left + n)
            open_still = self.opens[key >> np.uint64(42)]
            row, offset, key = row[open_still], offset[open_still], key[open_still]
            i = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[i] == key
            found.append((base[row[hit]] + offset[hit], np.full(hit.sum(), n), offset[hit] + n, i[hit]))
        source, size, level, piece = (np.concatenate(x) for x in zip(*found))
        # By level, then node, the longest piece first. Both sorts are stable: the first merges runs in order, and
        # the second counts, as short numbers allow that.
        order = np.argsort(((source + size) << 5) - size, kind="stable")
        level = level.astype(np.uint16) if level.max() < 1 << 16 else level
        order = order[np.argsort(level[order], kind="stable")]
        source, target, level, piece = source[order], (source + size)[order], level[order], piece[order]
        total = np.full(base[-1], -np.inf)
        total[base[:-1]] = 0
        chance = np.zeros(len(source))
        cuts = np.append(np.flatnonzero(np.diff(level.astype(np.int64), prepend=0)), len(level))
        for low, high in zip(cuts[:-1], cuts[1:]):  # all words' first characters, then their second ones, and so on
            reach = total[source[low:high]] + self.logs[piece[low:high]]
            heads = np.flatnonzero(np.diff(target[low:high], prepend=-1))
            top = np.maximum.reduceat(reach, heads)
            width = np.diff(np.append(heads, high - low))
            part = np.exp(reach - np.repeat(top, width))
            whole = np.add.reduceat(part, heads)
            total[target[low:high][heads]] = top + np.log(whole)
            chance[low:high] = part / np.repeat(whole, width)
        heads = np.flatnonzero(np.diff(target, prepend=-1))
        run = np.cumsum(chance)
        width = np.diff(np.append(heads, len(target)))
        run -= np.repeat(run[heads] - chance[heads], width)
        number = np.zeros(base[-1], np.int64)
        number[target[heads]] = np.arange(len(heads))
        last = heads + width - 1
        inner = np.ones(base[-1] + 1, bool)
        inner[base] = False
        ids = self.ids[piece]

        def draw(words, node, chance):
            node = base[words + 1] - 1 if node is None else node
            group = number[node]
            edge, end = heads[group], last[group]
            late = np.flatnonzero((run[edge] <= chance) & (edge < end))
            while len(late):
                edge[late] += 1
                late = late[(run[edge[late]] <= chance[late]) & (edge[late] < end[late])]
            return ids[edge], source[edge], inner[source[edge]]

        return draw

    def decode(self, ids: np.ndarray) -> str:
        """The exact text that ``encode`` was given."""
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")[1:]


def encode_documents(docs: DataFrame, vocabulary: list[tuple[str, float]], seed: int = 0, **options) -> DataFrame:
    """``doc_id``, sampled ``pieces`` (array of ids) and ``restored`` (whether they decode to the exact text).

    Reads ``doc_id`` and ``text`` and ignores other columns. A null or empty text has no pieces; repeated rows get the
    same ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = PieceSampler(shared.value, **options)
        for batch in batches:
            for start in range(0, batch.num_rows, 1500):
                rows = batch.slice(start, 1500)
                texts = [x or "" for x in rows.column(1).to_pylist()]
                found = sampler.encode(texts, rows.column(2).to_numpy().view(np.uint64))
                same = [sampler.decode(ids) == text for ids, text in zip(found, texts)]
                sizes = np.cumsum([0, *map(len, found)]).astype(np.int32)
                pieces = pa.ListArray.from_arrays(pa.array(sizes), pa.array(np.concatenate(found), pa.int32()))
                yield pa.RecordBatch.from_arrays([rows.column(0), pieces, pa.array(same)], ["doc_id", "pieces", "restored"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64(F.lit(seed), "doc_id").alias("key"))
    return rows.mapInArrow(encode, "doc_id long, pieces array<int>, restored boolean")
