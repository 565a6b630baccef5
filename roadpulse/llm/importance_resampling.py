"""Quality selection by importance resampling.

Each document's importance weight is the likelihood ratio of two hashed n-gram
generative models, one of good text and one of the raw corpus. Adding Gumbel
noise to the log weights and keeping the k largest keys draws k documents
without replacement in proportion to their weights.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import ngram_ratio
from roadpulse.llm.storage import checkpointed
from roadpulse.sources.tables import read_table

BINS = 4096


def good_share(labels: DataFrame, sigmas: float = 3.0) -> float:
    """Share of good documents among labelled ones, at the upper end of its sampling error."""
    found = labels.where("quality IN (0, 1)").agg(F.count("*").alias("n"), F.avg("quality").alias("share")).first()
    if not found.n:
        return 1.0
    return min(1.0, found.share + sigmas * math.sqrt(found.share * (1 - found.share) / found.n))


def with_importance(docs: DataFrame, ratios: list[float], seed: int = 0) -> DataFrame:
    """Add ``log_weight`` and ``sample_key``: the log weight plus Gumbel noise fixed by seed, doc_id and text."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return (
        ngram_ratio.with_words(docs)
        .withColumn("log_weight", ngram_ratio.log_ratio_sum(F.col("_words"), ratios))
        .drop("_words")
        .withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform)))
    )


def largest_keys_cut(keys: DataFrame, k: int) -> float:
    """The k-th largest value of a one-column frame, found by narrowing a histogram; -inf if there are not k.

    Each pass brings at most ``BINS`` counts to the driver, whatever the table's size.
    """
    name = keys.columns[0]
    low, high, n = keys.agg(F.min(name), F.max(name), F.count(name)).first()
    if k >= n:
        return -math.inf
    if k <= 0:
        return math.inf
    while low < high:
        width = (high - low) / BINS
        if low + width == low:
            break
        place = F.least(F.floor((F.col(name) - low) / width), F.lit(BINS - 1))
        inside = keys.where(F.col(name).between(low, high)).groupBy(place.alias("bin"))
        bins = inside.agg(F.count("*").alias("n"), F.min(name).alias("low"), F.max(name).alias("high")).collect()
        for row in sorted(bins, key=lambda row: -row.bin):
            if k <= row.n:
                low, high = row.low, row.high
                break
            k -= row.n
        if row.n == 1:
            break
    return low


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None, seed: int = 0) -> DataFrame:
    """All documents with ``log_weight``, ``sample_key`` and ``kept``, true for the share drawn.

    ``share`` defaults to the labelled share of good documents. A null or empty
    text has log weight zero. Equal keys at the cut are all kept. Columns of the
    input named like an added one are replaced.
    """
    share = good_share(labels) if share is None else share
    ratios = ngram_ratio.fit_log_ratios(docs, ngram_ratio.trusted_ids(labels))
    scored = with_importance(docs, ratios, seed)
    keys = checkpointed(scored.select("sample_key"))
    cut = largest_keys_cut(keys, math.ceil(share * keys.count()))
    return scored.withColumn("kept", F.col("sample_key") >= F.lit(cut))


def keep_resampled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The drawn documents, with the input's columns."""
    return resample(docs, labels).where("kept").select(*docs.columns)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight and selection of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return resample(docs, read_table(spark, folder, "labels")).select("doc_id", "log_weight", "sample_key", "kept")
