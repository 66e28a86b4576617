"""Near duplicates, components, fingerprints and top-k search against plain versions on made-up rows."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from insiderscan.llm import fingerprints, neardup, topk
from insiderscan.llm.components import connected_components


def shingles(text, width=5):
    words = (text or "").lower().split()
    n = min(width, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def made_up_texts(seed=3):
    """Copies, edited copies, texts that share a passage, and odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=40))
    texts = [None, "", " \n\t ", "one", "One", "one two", "a b c d e", "A b  c d\ne"]
    for _ in range(6):
        base = rng.choices(words, k=rng.choice([30, 120, 400]))
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 6])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        texts += [" ".join(rng.choices(words, k=25)) + " " + passage for _ in range(8)]
    return texts


def test_near_duplicates_match_all_pairs(spark):
    texts = made_up_texts()
    # The other columns bear names that the operator uses itself.
    docs = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in enumerate(texts)], "doc_id long, text string, n int, root string, value int")
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = smallest_reachable(sets, links)
    for block in (4, 1024):  # small blocks cut every list
        got = {tuple(r) for r in neardup.near_duplicates(docs, block_rows=block).collect()}
        assert got == {(i, len(s), root[i], root[i] == i) for i, s in sets.items()}
    kept = neardup.keep_one(docs.unionAll(docs.limit(5)), neardup.near_duplicates(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted({*root.values()})


def test_training_corpus_keeps_one_of_documents_80_percent_alike(spark):
    words = [f"w{i}" for i in range(104)]  # 100 shingles; the second text has 82 of them
    rows = [(1, " ".join(words)), (2, " ".join(words[:86])), (3, " ".join(["other", *words[:3], "text", *words[60:]]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, "").collect()) == [1, 3]


def test_near_duplicates_without_rows_or_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert neardup.near_duplicates(empty).count() == 0
    assert neardup.near_duplicates(spark.createDataFrame([(None, "a b")], "doc_id long, text string")).count() == 0


def test_components_of_a_chain_a_star_and_a_circle(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 240)] + [(1, 2), (2, 3), (3, 1), (9, 9), (None, 4)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {x for link in links for x in link if x is not None and link[0] != link[1] and None not in link}
    assert got == {n: r for n, r in smallest_reachable(nodes, [(a, b) for a, b in links if a in nodes and b in nodes]).items() if n != r}


def test_fingerprints_estimate_and_merge(spark):
    texts = made_up_texts()
    a, b = F.col("a"), F.col("b")
    pairs = spark.createDataFrame(list(zip(texts, texts[1:])), "x string, y string").select(
        "x", "y", fingerprints.fingerprint(F.col("x")).alias("a"), fingerprints.fingerprint(F.col("y")).alias("b"))
    for r in pairs.select("x", "y", "a", fingerprints.resemblance(a, b).alias("near"), fingerprints.containment(a, b).alias("within"),
                          fingerprints.distinct_shingles(a).alias("n")).collect():
        x, y = shingles(r.x), shingles(r.y)
        assert len(r.a) == min(128, len(x)) and abs(r.n - len(x)) <= 0.4 * len(x)
        assert abs(r.near - (1 if x == y else len(x & y) / len(x | y))) < 0.2
        assert abs(r.within - (len(x & y) / len(x) if x else 1)) < 0.3
    parts = pairs.select(F.lit(1).alias("k"), a.alias("f"))
    merged = fingerprints.merge_rows(parts, "k", "f").first().f
    assert merged == sorted({v for r in parts.collect() for v in r.f})[:128]


@pytest.mark.parametrize("values", [[-3, 0, 0, 0, 2, 9], [-3, -1, 2, 9]], ids=["sparse", "dense"])
def test_top_products_match_all_pairs(spark, values):
    rng = random.Random(5)
    rows = [(i, [rng.choice(values) for _ in range(6)]) for i in range(150)]
    odd = [(200, None), (201, [1, None]), (None, [1, 1]), (203, [9]), (204, [2 ** 40] * 6)]
    table = spark.createDataFrame(rows + odd[:1] + odd[2:], "vec_id long, weights array<long>")
    known = dict(rows + odd[3:])
    queries = [i for i in known if i % 20 == 0 or i == 204]
    want = set()
    for q in queries:
        scores = sorted((-sum(x * y for x, y in zip(known[q], v)), i) for i, v in known.items() if i != q)[:7]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    got = topk.top_products(table, table.where(F.col("vec_id").isin(queries)), k=7, tile_rows=40, tile_queries=3)
    assert {tuple(r) for r in got.collect()} == {(q, r, i, s) for q, r, i, s in want}
    assert topk.top_products(table.limit(0), table, k=3).count() == 0


def test_quantized_leaves_out_broken_vectors(spark):
    rows = [([0.5, -0.01],), ([float("nan")],), ([1.0, None],), ([float("inf")],), (None,), ([],)]
    got = spark.createDataFrame(rows, "v array<float>").select(topk.quantized(F.col("v")).alias("q")).collect()
    assert [r.q for r in got] == [[32, -1], None, None, None, None, []]
