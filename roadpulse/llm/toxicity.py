"""Toxicity scores of documents from a subword classifier fitted on labelled ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.subword_classifier import SubwordModel, train
from roadpulse.llm.words import document_chunks, text_bytes
from roadpulse.sources.tables import read_table

MOST_PER_LABEL = 2_000
LONGEST_TRAINING_TEXT = 20_000
LEAST_SCORE = 0.3


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of ids that never takes part in training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_per_label: int = MOST_PER_LABEL) -> SubwordModel:
    """Train on at most ``most_per_label`` toxic and as many clean labelled documents.

    Documents are picked by the hash of their id, never from the held-out
    quarter. Longer texts than ``LONGEST_TRAINING_TEXT`` characters are passed over.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_per_label) for t in (0, 1)]
    texts = docs.select("doc_id", "text").where(F.length("text") <= LONGEST_TRAINING_TEXT)
    sample = texts.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").select("text", "toxic", "doc_id").toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return train(sample["text"], sample["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """doc_id and ``score`` of every document, from its whole text; a null or empty text gets the lowest score."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            found = np.zeros(batch.num_rows)
            for first, last in document_chunks(offsets):
                own = offsets[first : last + 1]
                found[first:last] = model.scores(data[own[0] : own[-1]], own - own[0])
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(found)})

    columns = docs.select("doc_id", "text")
    kind = dict(columns.dtypes)["doc_id"]
    return columns.mapInArrow(score, f"doc_id {kind}, score double")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and prediction of every document, with a mark for those kept out of training."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted")
    )
