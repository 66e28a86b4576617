"""Language identification: sparse multinomial logistic regression on character n-grams.

A text becomes TF-IDF weights of hashed n-grams. Follow-the-regularised-leader with elastic-net
penalties fits the weights, and a temperature fitted on texts kept aside makes the scores honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from insiderscan.llm.hashing import mix

SIZES = (1, 2, 3)
CHUNK = 1 << 18


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # one row per n-gram bucket, one column per language
    bias: np.ndarray
    idf: np.ndarray
    temperature: float = 1.0

    def probabilities(self, text: str) -> np.ndarray:
        buckets, values = features(text, self.idf)
        return softmax((values @ self.weights[buckets] + self.bias) / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def ngram_counts(text: str, buckets: int) -> np.ndarray:
    """How often the text's n-grams, in lower case, fall into each bucket; read in chunks of bounded size."""
    text, total = text.lower(), np.zeros(buckets, np.int64)
    for start in range(0, len(text), CHUNK):
        part = text[start:start + CHUNK + max(SIZES) - 1]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        key = np.zeros(len(codes), np.uint64)
        for n in range(1, max(SIZES) + 1):
            if len(codes) < n:
                break
            key = (key[:len(codes) - n + 1] << np.uint64(21)) + codes[n - 1:]
            if n in SIZES:
                found = mix(key[:CHUNK] + np.uint64(n << 62 if n < 4 else 0)) & np.uint64(buckets - 1)
                total += np.bincount(found.astype(np.int64), minlength=buckets)
    return total


def features(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and TF-IDF weights of one text, scaled to length 1."""
    counts = ngram_counts(text, len(idf))
    buckets = np.flatnonzero(counts)
    values = counts[buckets] * idf[buckets]
    norm = np.sqrt(values @ values)
    return buckets, (values / norm if norm else values).astype(np.float32)


def train(docs: DataFrame, rows_per_language: int = 1000, buckets: int = 1 << 15, seed: int = 7, **fit) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``docs``; ``doc_id`` only helps to draw the sample.

    Document frequencies cover every row that has a language and a letter in its text. The weights are fitted on
    at most ``rows_per_language`` texts of each language, a fifth of which only set the temperature. Rows that repeat
    an id and a text count once in that sample. Without any labelled text the model knows no language.
    """
    known = docs.select("doc_id", "text", "lang").where("lang is not null").where(F.col("text").rlike(r"\p{L}"))

    def document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(buckets, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                total += ngram_counts(text.as_py(), buckets) > 0
                rows += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, buckets), pa.int64()),
                                          pa.array(np.append(rows, total), pa.int64())], ["bucket", "df"])

    frequency = (known.select("text").mapInArrow(document_frequency, "bucket long, df long")
                 .groupBy("bucket").agg(F.sum("df").alias("df")).toPandas().set_index("bucket")["df"])
    rows = int(frequency.get(-1, 0))
    df = frequency.reindex(range(buckets), fill_value=0).to_numpy(float)
    idf = np.log((1 + rows) / (1 + df)) + 1

    # A row's draw is its place among all numbers from 0 to 1, so the smallest draws are a random sample. Only draws below
    # a bound, which about 1.5 times the wanted rows pass however many there are, go on to be ranked.
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    drawn = known.select("lang", "text", key.alias("key"))
    wanted = 1.5 * (rows_per_language + 10 * rows_per_language ** 0.5 + 50)
    bounds = drawn.groupBy("lang").agg((wanted / F.approx_count_distinct("key")).alias("bound"))
    order = Window.partitionBy("lang").orderBy("key", "text")
    # One bound for each language, of which the model itself holds a column of weights.
    chosen = (drawn.join(F.broadcast(bounds), "lang").where(F.col("key") / 2.0 ** 64 + 0.5 <= F.col("bound"))
              .groupBy("lang", "key").agg(F.min("text").alias("text"))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows_per_language))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(x.as_py(), idf) for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([
                pa.array([x.astype(np.int32) for x, _ in found], pa.list_(pa.int32())),
                pa.array([y for _, y in found], pa.list_(pa.float32())), batch.column(1), batch.column(2)],
                ["buckets", "values", "lang", "place"])

    # The sample has a fixed size, so it may go to the driver.
    sample = chosen.select("text", "lang", "place").mapInArrow(
        vectors, "buckets array<int>, values array<float>, lang string, place int").toArrow()
    examples = sorted(zip(sample["place"].to_pylist(), sample["lang"].to_pylist(),
                          (np.array(x.as_py(), np.int64) for x in sample["buckets"]),
                          (np.array(x.as_py(), np.float32) for x in sample["values"])), key=lambda e: e[:2])
    return fit_model([(b, v, lang) for _, lang, b, v in examples], idf, **fit)


def fit_model(examples: list[tuple[np.ndarray, np.ndarray, str]], idf: np.ndarray, rounds: int = 4, rate: float = 1.0,
              smooth: float = 1.0, l1: float = 1e-3, l2: float = 1e-4) -> LanguageModel:
    """Fit weights by follow-the-regularised-leader, then the temperature on every fifth example."""
    languages = sorted({lang for _, _, lang in examples})
    number = {lang: i for i, lang in enumerate(languages)}
    shape = (len(idf) + 1, len(languages))  # the last row is the bias
    pull, squares, weights = np.zeros(shape), np.zeros(shape), np.zeros(shape)
    kept = examples[::5] if len(examples) >= 50 else []
    fitted = [e for i, e in enumerate(examples) if i % 5] if kept else examples
    for _ in range(rounds):
        for buckets, values, lang in fitted:
            rows, x = np.append(buckets, len(idf)), np.append(values, np.float32(1))
            error = softmax(x @ weights[rows])
            error[number[lang]] -= 1
            g, n = x[:, None] * error, squares[rows]
            pull[rows] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / rate * weights[rows]
            squares[rows] = n + g * g
            z = pull[rows]
            weights[rows] = np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((smooth + np.sqrt(squares[rows])) / rate + l2))
    model = LanguageModel(languages, weights[:-1].astype(np.float32), weights[-1], idf)
    if kept:
        scores = np.array([v @ model.weights[b] + model.bias for b, v, _ in kept])
        truth = np.array([number[lang] for _, _, lang in kept])
        tried = np.geomspace(0.05, 20, 200)
        loss = [-np.log(softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in tried]
        model.temperature = float(tried[int(np.argmin(loss))])
    return model


def _predicted(model: LanguageModel, text: str | None) -> tuple[str, float]:
    if not text or not model.languages or not any(c.isalpha() for c in text):
        return "und", 0.0
    p = model.probabilities(text)
    return model.languages[int(p.argmax())], float(p.max())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row's whole text.

    ``und`` with score 0 where the text is null or has no letter, or where the model knows no language.
    Only ``text`` counts for the prediction; repeated rows are each answered.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(**shared.value)
        for batch in batches:
            found = [_predicted(known, text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x for x, _ in found], pa.string()),
                                              pa.array([y for _, y in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def with_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the rows whose language is ``und``; a null ``lang`` becomes the predicted one.

    All other columns stay as they are. A model that knows no language rejects nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    at, text = docs.columns.index("lang"), docs.columns.index("text")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(**shared.value)
        for batch in batches:
            found = [_predicted(known, x.as_py())[0] for x in batch.column(text)]
            langs = [old or new for old, new in zip(batch.column(at).to_pylist(), found)]
            batch = pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(langs, pa.string()), *batch.columns[at + 1:]], batch.schema.names)
            yield batch.filter(pa.array([x != "und" for x in found], pa.bool_()))

    return docs.mapInArrow(label, docs.schema) if model.languages else docs
