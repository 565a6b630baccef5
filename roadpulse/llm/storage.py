"""Cutting lineage through the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadpulse.session import checkpoint_root, work_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """Save a narrow intermediate result, so that losing an executor does not repeat the work before it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """Save an intermediate result as a compressed table in a new shared folder and read it back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
