"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder) whose result is saved and read
again as the next one's documents. ``folder`` holds the labels and the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.llm import importance_resampling, latent_decontamination, ngram_join, packing, quality_rules
from roadpulse.llm.storage import written
from roadpulse.llm.tokens import tokenizer_json
from roadpulse.sources.tables import read_table


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn by importance resampling towards those labelled good."""
    return importance_resampling.keep_resampled(docs, read_table(spark, folder, "labels"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the text statistics and the n-gram likelihood test."""
    return quality_rules.keep_by_rules(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word n-grams."""
    return ngram_join.keep_one_of_each(docs, width=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return latent_decontamination.keep_uncontaminated(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents' token ids, placed in training sequences of 2048 ids."""
    return packing.pack_documents(docs, tokenizer_json())


STAGES = [
    ("quality classifier", select_quality),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, saving each result in the shared checkpoint folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
