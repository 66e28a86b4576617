"""Document fingerprints: bottom-k sketches of word shingles, with DataFrame functions only.

A fingerprint holds the smallest distinct hashes of a text's shingles, in order. Two fingerprints of one
size tell how alike their texts are, how much of one lies in the other and how many distinct shingles
each has. Those of a text's parts merge into that of the whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def fingerprint(text: Column, size: int = 128, width: int = 5) -> Column:
    """The ``size`` smallest hashes of the text's distinct shingles of ``width`` words.

    Words are separated by ASCII white space; letter case counts for nothing. A text of fewer words has
    one shingle. A null, empty or blank text has an empty fingerprint.
    """
    plain = F.trim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\x0b\x0c\r"))

    def hashes(words: Column) -> Column:
        many = F.transform(F.sequence(F.lit(0), F.size(words) - width),
                           lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(width)]))
        return (F.when(F.size(words) >= width, many).when(F.get(words, F.lit(0)) != "", F.array(F.xxhash64(words)))
                .otherwise(F.array().cast("array<bigint>")))

    return _smallest(F.array_distinct(bound(F.split(plain, r"[ \t\n\x0B\f\r]+"), hashes)), size)


def _smallest(values: Column, size: int) -> Column:
    return F.slice(F.sort_array(values), 1, size)


def merge(a: Column, b: Column, size: int = 128) -> Column:
    """The fingerprint of two parts together."""
    return _smallest(F.array_union(a, b), size)


def merge_rows(parts: DataFrame, key: str, column: str, size: int = 128) -> DataFrame:
    """One fingerprint per ``key`` from those of its parts, however many there are.

    Spark keeps the ``size`` smallest values of each key in every task before it shuffles them.
    """
    values = parts.select(key, F.explode(column).alias("value")).distinct()
    order = Window.partitionBy(key).orderBy("value")
    return (values.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
            .groupBy(key).agg(F.sort_array(F.collect_list("value")).alias(column)))


def resemblance(a: Column, b: Column, size: int = 128) -> Column:
    """Estimated Jaccard similarity, from 0 to 1; two empty fingerprints are alike, and a null one is like nothing."""
    share = bound(merge(a, b, size), lambda union: F.when(F.size(union) == 0, 1.0).otherwise(
        F.size(F.array_intersect(union, F.array_intersect(a, b))) / F.size(union)))
    return F.when(a == b, 1.0).otherwise(F.coalesce(share, F.lit(0.0)))


def distinct_shingles(a: Column, size: int = 128) -> Column:
    """Estimated number of distinct shingles: exact below ``size``, else from how dense the smallest hashes lie."""
    span = F.element_at(a, -1).cast("double") + F.lit(2.0 ** 63)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) * F.lit(2.0 ** 64) / span)


def containment(a: Column, b: Column, size: int = 128) -> Column:
    """Estimated share of the shingles of ``a`` that are also in ``b``."""
    both = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, size)))


def encoded(a: Column) -> Column:
    """A fingerprint as text: its values in order, eight bytes each, in base 64."""
    return F.base64(F.unhex(F.array_join(F.transform(a, lambda x: F.lpad(F.hex(x), 16, "0")), "")))
