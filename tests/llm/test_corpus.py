"""The whole corpus pipeline on made-up documents."""

import os
import random

import pytest

import corpus_pipeline
from insiderscan.llm import jobs, packing
from insiderscan.session import new_output_path


def test_corpus_of_made_up_documents(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder with a vocabulary")
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("ba", "ke", "li", "mo", "nu") for b in ("ra", "st", "ven", "x", "zo")]
    texts = {i: " ".join(rng.choices(words, k=60)) + f"\n  end {i}." for i in range(40)}
    rows = [(i, text, "aa" if i % 3 else None, "site", len(text)) for i, text in texts.items()]
    # An exact and a near copy, texts without a letter, and a made-up address.
    rows += [(100, texts[3], "aa", "site", 0), (101, texts[4] + " more", "aa", None, None), (102, "12 !?", "aa", "site", 5), (103, None, "aa", "site", None),
             (104, "", None, None, 0), (105, "Write to ann.smith@mail.example.com today", "aa", "site", 41)]
    folder = new_output_path(spark, "made-up-corpus")
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    found = {}
    for r in corpus_pipeline.run(spark, folder).orderBy("doc_id", "piece").collect():
        found.setdefault(r.doc_id, []).extend(r.tokens)
    decoder = packing.encoding(jobs.token_ranks())
    told = {i: decoder.decode(ids) for i, ids in found.items()}
    letter = told.pop(105)
    assert told == texts
    assert letter.startswith("Write to ") and letter.endswith("@mail.example.com today") and "ann.smith" not in letter

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
        assert stage(spark, docs.limit(0), folder).count() == 0
