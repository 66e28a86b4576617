"""A training corpus from raw documents: with a language label, no near duplicates, no personal data, then batches.

Each stage takes the session, its predecessor's documents and the folder of tables. All but the last return documents
with the same columns. ``run`` writes each result to the shared folder and hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insiderscan.llm import jobs, language, neardup, packing, pseudonyms
from insiderscan.llm.storage import stored


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter; one without a language label gets the predicted one."""
    return language.with_known_language(docs, language.train(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are at least 80 % alike."""
    return neardup.keep_one(docs, neardup.near_duplicates(docs, threshold=0.8))


def pseudonymous(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by pseudonyms."""
    return pseudonyms.pseudonymize(docs, jobs.pseudonym_key()).withColumn("n_chars", F.length("text").cast("long"))


def batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training batches."""
    return packing.pack(packing.tokenize(docs, jobs.token_ranks()))


STAGES = [("language", known_languages), ("near duplicates", one_of_each), ("personal data", pseudonymous), ("packing", batches)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
