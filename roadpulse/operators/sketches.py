"""Approximate aggregates for very large histories: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.predicates import real


def approx_distinct_sensors(readings: DataFrame, by: str = "zone", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sensors per group (relative standard deviation ``rsd``)."""
    return readings.groupBy(by).agg(F.approx_count_distinct("sensorId", rsd).cast("double").alias("sensors"))


def approx_speed_quantiles(readings: DataFrame, by: str = "roadId", accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile of speed per group from a mergeable quantile sketch.

    ``percentile_approx`` returns an actual value whose rank is within
    ``n / accuracy`` of the exact rank; NaN and null speeds are left out.
    """
    q = F.percentile_approx(real("averageSpeed"), [0.5, 0.9, 0.99], accuracy)
    return (
        readings.filter(real("averageSpeed").isNotNull())
        .groupBy(by)
        .agg(q.alias("q"))
        .select(by, F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def hot_sensors(readings: DataFrame, k: int = 10) -> DataFrame:
    """The k sensors sending the most readings.

    Counts are exact: a grouped count combines map-side, so its shuffle carries
    one row per sensor and task, and a top-k keeps only k rows per task. This is
    cheaper than a sketch plus a verification pass and has no estimation error.
    """
    counts = readings.filter(F.col("sensorId").isNotNull()).groupBy("sensorId").agg(F.count(F.lit(1)).alias("readings"))
    top = counts.orderBy(F.desc("readings"), F.asc("sensorId")).limit(k)
    return top.select("sensorId", "readings")
