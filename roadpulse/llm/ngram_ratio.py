"""Hashed n-gram multinomials of trusted and of raw text, and their log ratios.

Every word and every pair of neighbouring words falls into one of a fixed
number of buckets. Two multinomials over the buckets are estimated in one pass
over all documents: one from all of them, one from documents known to be good.
The log ratio of a bucket says how much likelier trusted text is to use it.
All steps are DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
MOST_TRUSTED = 50_000
PRIOR = 50.0


def words_of(text: Column) -> Column:
    """Words of a text, split at blanks; none for a null text."""
    return F.coalesce(F.array_remove(F.split(F.translate(text, "\t\n\x0b\f\r", "     "), " "), ""), F.array().cast("array<string>"))


def with_words(docs: DataFrame) -> DataFrame:
    """Add ``_words``, the words of ``text``, split once for each row.

    The condition always holds. As the optimiser can't know that it gives the
    same value twice, it neither copies the split into every expression over
    the words nor moves filters on them below it.
    """
    return docs.withColumn("_words", F.when(F.monotonically_increasing_id() >= 0, words_of(F.col("text"))))


def ngram_buckets(words: Column, buckets: int = BUCKETS) -> Column:
    """Bucket of every word and of every word with its successor (the last one with the end of the text)."""
    single = F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(buckets)).cast("int"))
    pairs = F.transform(
        words, lambda w, i: F.pmod(F.xxhash64(w, F.coalesce(F.get(words, i + 1), F.lit(""))), F.lit(buckets)).cast("int")
    )
    return F.concat(single, pairs)


def trusted_ids(labels: DataFrame, most: int = MOST_TRUSTED) -> DataFrame:
    """At most ``most`` ids of documents labelled good, chosen by the hash of the id."""
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def fit_log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS, prior: float = PRIOR) -> list[float]:
    """Log of trusted over raw probability for each bucket.

    ``trusted`` holds a bounded number of doc_ids and is broadcast; the counts
    cover every document. ``prior`` is the weight, in n-grams per bucket, of
    the raw distribution in the trusted one, so a bucket with little evidence
    has a ratio near zero. Without trusted text or documents all ratios are zero.
    """
    marked = docs.select("doc_id", "text").join(F.broadcast(trusted.withColumn("trusted", F.lit(True))), "doc_id", "left")
    counts = (
        with_words(marked)
        .select("trusted", F.explode(ngram_buckets(F.col("_words"), buckets)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count("trusted").alias("trusted"))
        .collect()
    )
    raw, good = [1.0] * buckets, [0.0] * buckets
    for row in counts:
        raw[row.bucket] += row.raw
        good[row.bucket] += row.trusted
    all_raw, all_good = sum(raw), sum(good)
    if not all_good:
        return [0.0] * buckets
    weight = prior * buckets
    return [
        math.log((g + weight * r / all_raw) / (all_good + weight)) - math.log(r / all_raw) for r, g in zip(raw, good, strict=True)
    ]


def log_ratio_sum(words: Column, ratios: list[float]) -> Column:
    """Sum of the log ratios of a text's n-grams; zero for a text without words."""
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in ratios)), ",").cast("array<double>")
    return F.aggregate(ngram_buckets(words, len(ratios)), F.lit(0.0), lambda total, bucket: total + F.get(table, bucket))
