"""Corpus jobs over a folder of tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insiderscan.llm import language, lexical, licenses, neardup, packing, pieces, pseudonyms, simhash, topk, warc


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@cache
def pseudonym_key() -> bytes:
    """The secret key of the pseudonyms, from PSEUDONYM_KEY.

    Where that is unset, a random one for this process: its pseudonyms match each other, but nobody can undo them.
    """
    return os.environ.get("PSEUDONYM_KEY", "").encode() or secrets.token_bytes(32)


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"TOKENIZER_DIR must name the folder that holds {name}")
    return os.path.join(folder, name)


@cache
def token_ranks() -> dict[bytes, int]:
    """The vocabulary in which texts are packed, a byte-level one for many languages."""
    return packing.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; the other third is held out."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training batches of all documents' tokens, in length buckets with the least padding."""
    return packing.pack(packing.tokenize(_table(spark, data_dir, "documents"), token_ranks()))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 85 % alike, and the one to keep of each."""
    return neardup.near_duplicates(_table(spark, data_dir, "documents"), threshold=0.85)


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, pseudonym_key(), count_column="n_replaced")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others, by inner product of quantized components."""
    rows = _table(spark, data_dir, "embeddings").select("vec_id", topk.quantized(F.col("embedding")).alias("weights"))
    return topk.top_products(rows, rows.where(F.col("vec_id") % 20 == 0), k=20)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all fetched pages and list the records read back from the archives."""
    return warc.archive_and_read(_table(spark, data_dir, "pages"))


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in all documents."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled subword ids of all documents."""
    vocabulary = pieces.read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return pieces.encode_documents(_table(spark, data_dir, "documents"), vocabulary)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and groups of those that differ in at most three bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item, to find texts that leak it into a corpus."""
    return lexical.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
