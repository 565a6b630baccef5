"""Runs and gaps along event time: congestion episodes and sensor silences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.predicates import is_congested
from roadpulse.functions.timefmt import floor_ntz, seconds_between
from roadpulse.operators.ordered import gaps_longer_than, running_count_before
from roadpulse.operators.timeseries import timed

HOUR = 3600


def congestion_episodes(readings: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Maximal runs of consecutive congested readings per road, in (ts, seq) order.

    Gaps-and-islands: a congested row's episode is identified by how many
    non-congested rows of its road precede it. That count is a skew-safe running
    count, so no road is ever held in one task; episodes are then plain
    aggregates (min/max/count) with map-side combining. ``bucket_seconds``
    bounds the rows one task sorts: a road's readings of one bucket.
    """
    rows = (
        timed(readings)
        .filter(F.col("roadId").isNotNull())
        .select("roadId", "seq", "ts", is_congested().alias("congested"))
    )
    numbered = running_count_before(
        rows, ["roadId"], ["ts", "seq"], floor_ntz("ts", bucket_seconds), ~F.col("congested"), "calm_before"
    )
    return (
        numbered.filter("congested")
        .groupBy("roadId", "calm_before")
        .agg(
            F.min(F.struct("ts", "seq")).alias("first"),
            F.max("ts").alias("end_ts"),
            F.count(F.lit(1)).alias("readings"),
        )
        .select(
            "roadId",
            F.col("first.seq").alias("start_seq"),
            F.col("first.ts").alias("start_ts"),
            "end_ts",
            "readings",
        )
    )


def sensor_silence_gaps(readings: DataFrame, gap_seconds: int = HOUR) -> DataFrame:
    """Consecutive distinct event times of a sensor more than ``gap_seconds`` apart.

    A gap longer than the bucket crosses bucket boundaries, so buckets of
    ``gap_seconds`` reduce the work to a per-(sensor, bucket) min/max aggregate.
    """
    rows = timed(readings).filter(F.col("sensorId").isNotNull()).select("sensorId", "ts")
    pairs = gaps_longer_than(rows, ["sensorId"], "ts", floor_ntz("ts", gap_seconds))
    gap = seconds_between(F.col("cur"), F.col("prev"))
    return pairs.select(
        "sensorId", F.col("prev").alias("gap_start"), F.col("cur").alias("gap_end"), gap.alias("gap_seconds")
    ).filter(F.col("gap_seconds") > gap_seconds)
