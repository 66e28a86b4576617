"""Prefix tries, SimHash groups and lexical search against plain versions on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from insiderscan.llm import lexical, prefixes, simhash


def plain_trie(turns, conversations):
    told = defaultdict(list, {c: [] for c in conversations if c is not None})
    for conv, turn, role, text in turns:
        if conv is not None:
            told[conv].append((turn is not None, turn or 0, role or "", text or ""))
    told = {c: [t[2:] for t in sorted(rows)] for c, rows in told.items()}
    nodes = defaultdict(list)
    for conv in sorted(told):
        for depth in range(len(told[conv]) + 1):
            nodes[tuple(told[conv][:depth])].append(conv)
    children, leaves, saved = Counter(n[:-1] for n in nodes if n), Counter(), Counter()
    for node, members in nodes.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(members) - 1) * len(node[-1][1].encode()) if node else 0
    ends = {n: ",".join(str(c) for c in m if len(told[c]) == len(n)) for n, m in nodes.items()}
    return {(m[0], len(n), nodes[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n],
             hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in nodes.items()}


@pytest.mark.parametrize("counters", [64, 1 << 20])  # with few counters, many singletons look shared
def test_prefix_trie_matches_a_plain_one(spark, counters):
    rng = random.Random(5)
    turns = [(None, 1, "user", "lost"), (7, None, None, None), (7, None, None, None), (900_000, 0, "user", "é"), (-3, 2, "user", "a")]
    for conv in range(10, 90):
        turns += [(conv, i, rng.choice("ua"), rng.choice(["a", "b", "", None])) for i in range(rng.choice([1, 2, 3, 9]))]
    for conv in range(200, 260):  # copies
        turns += [(conv, 0, "user", "same"), (conv, 1, "assistant", "words")]
    more = [7, 5, None, 1000, 5]
    rows = spark.createDataFrame([(*t, 1, 2) for t in turns], "conv_id long, turn int, role string, text string, a int, pos int")
    got = prefixes.prefix_trie(rows, spark.createDataFrame([(c,) for c in more], "conv_id long"), counters).collect()
    want = plain_trie(turns, more)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_prefix_trie_of_nothing(spark):
    rows = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefixes.prefix_trie(rows).count() == 0


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(2)
    words = [f"w{i}é" for i in range(300)]
    texts = [None, "", " \t\n", "One", "one", "one two", "a b c", "A  b\tc"]
    for _ in range(5):  # chains of copies, each a little further from the first
        text = rng.choices(words, k=400)
        for _ in range(40):
            text[rng.randrange(400)] = rng.choice(words)
            texts.append(" ".join(text))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "one", 0), (3, "One", 1)], "doc_id long, text string, mark int")
    marks = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    root = dict.fromkeys(marks)
    for i in marks:
        if root[i] is None:
            new = {i}
            while new:
                root.update(dict.fromkeys(new, i))
                new = {b for b in marks if root[b] is None and any((marks[a] ^ marks[b]).bit_count() <= 3 for a in new)}
    want = {(i, f"{m:016x}", root[i]) for i, m in marks.items()}
    assert len({r[2] for r in want}) < len(want) / 2
    for tile_rows in (4, 1024):  # small tiles cut every list
        got = simhash.near_duplicates(docs, tile_rows=tile_rows).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def plain_search(docs, items, k):
    def terms(text):
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))

    held = [(i, terms(t)) for i, t in docs if i is not None and terms(t)]
    n, length = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    found = set()
    for item, text in items:
        scores = []
        for doc, counts in held:
            m = 75 + 25 * counts.total() * n // length
            scores.append((-sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * counts[t] // (1000 * counts[t] + 12 * m))
                                for t, times in terms(text).items() if t in counts), doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0])[:k], 1)}
    return found


def test_search_matches_a_full_ranking(spark):
    rng = random.Random(4)
    words = [f"t{i}" for i in range(60)] + ["É", "é", "x-y", "Zürich", "ab1"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 5, 40, 300])))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, "-- !"), (None, "t1"), (403, docs[5][1]), (404, docs[5][1])]
    items = [(f"i{i}", " ".join(rng.choices([*words, "unknown"], k=12))) for i in range(9)] + [("none", None), ("dash", "-"), ("absent", "unknown")]
    tables = (spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, m int"),
              spark.createDataFrame([(*i, 1) for i in items], "item_id string, text string, item int"))
    want = plain_search(docs, items, 7)
    for slice_bytes in (100, 1 << 18):  # items in several slices, and in one
        got = lexical.search(*tables, k=7, slice_bytes=slice_bytes).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert lexical.search(tables[0].limit(0), tables[1]).count() == lexical.search(tables[0], tables[1].limit(0)).count() == 0


def test_a_long_text_is_counted_in_pieces():
    text = "ab é1 " * 400_000
    assert lexical.term_counts(text) == {b"ab": 400_000, "é1".encode(): 400_000}


def test_fingerprint_lists_are_never_sent_to_all_tasks(spark):
    classes = spark.range(1000).selectExpr("id as node", "xxhash64(id) as mark")
    plan = simhash._lists(classes, simhash.block_masks(3, 6))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
