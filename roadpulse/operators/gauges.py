"""Gauges: the last value of each labelled series, now, at an instant or on a grid.

A gauge holds the three measures of one reading. "Latest" is the greatest
(ts, seq), so a late reading never overwrites a newer one. Everything here is an
aggregate of ``max(struct(ts, seq, measures))``: it combines map-side and needs
no ordering of a whole series in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.timefmt import ntz_micros, ntz_literal
from roadpulse.operators.timeseries import timed
from roadpulse.schema import GAUGE_KEY, LABELS, MEASURES, METRIC_OF_MEASURE


def _last_row(cols: list[str] = MEASURES) -> "F.Column":
    return F.max(F.struct("ts", "seq", *cols))


def latest_of(timed_rows: DataFrame, labels: list[str] = LABELS) -> DataFrame:
    """Latest measures and ts per label set of rows that already carry ``ts``."""
    return (
        timed_rows.groupBy(*labels)
        .agg(_last_row().alias("last"))
        .select(*labels, *[F.col(f"last.{m}").alias(m) for m in MEASURES], F.col("last.ts").alias("ts"))
    )


def latest_gauges(readings: DataFrame, labels: list[str] = LABELS) -> DataFrame:
    """Current gauges: per label set, the measures of its reading with the greatest (ts, seq)."""
    return latest_of(timed(readings), labels)


def snapshot_at(readings: DataFrame, at: dt.datetime, labels: list[str] = LABELS) -> DataFrame:
    """Gauges as they stood at ``at``: the latest reading with ts <= at; gauges never expire."""
    return latest_of(timed(readings).filter(F.col("ts") <= ntz_literal(at)), labels)


def registered_gauges(readings: DataFrame) -> DataFrame:
    """Gauges as the exporter publishes them.

    A gauge key (sensor, road, zone) takes its road type from its first reading
    and keeps it. Among keys with equal labels, the key whose first reading came
    first owns the label set; the other keys are never published. The owner's
    last reading gives the values, whatever road type that reading carries.
    """
    keys = (
        timed(readings)
        .groupBy(*GAUGE_KEY)
        .agg(
            F.min(F.struct("ts", "seq", "roadType")).alias("first"),
            _last_row().alias("last"),
        )
        .withColumn("labelType", F.col("first.roadType"))
    )
    owners = keys.groupBy("roadId", "zone", "labelType").agg(
        F.min(F.struct(F.col("first.ts"), F.col("first.seq"), "sensorId", "last")).alias("owner")
    )
    return owners.select(
        "roadId",
        "zone",
        F.col("labelType").alias("roadType"),
        F.col("owner.sensorId").alias("sensorId"),
        *[F.col(f"owner.last.{m}").alias(m) for m in MEASURES],
        F.col("owner.last.ts").alias("ts"),
    )


def resample_gauges(
    readings: DataFrame, start: dt.datetime, end: dt.datetime, step_seconds: int, labels: list[str] = LABELS
) -> DataFrame:
    """Gauges sampled at ``start + k * step`` (k >= 0, tick <= end), carrying values forward.

    Each reading is mapped to the first tick at or after it (readings at or
    before ``start`` all go to ``start``), reduced to the latest per (labels,
    tick), and only then filled forward between ticks. The fill window runs
    over at most one row per tick and label set, however many readings there are.
    """
    step_us = step_seconds * 1_000_000
    start_lit, end_lit = ntz_literal(start), ntz_literal(end)
    last_k = int((end - start).total_seconds() * 1_000_000) // step_us
    since_start = ntz_micros("ts") - ntz_micros(start_lit)
    k = F.when(since_start <= 0, F.lit(0)).otherwise(F.ceil(since_start / F.lit(step_us)))
    per_tick = (
        timed(readings)
        .filter(F.col("ts") <= end_lit)
        .withColumn("k", k.cast("long"))
        .filter(F.col("k") <= last_k)
        .groupBy(*labels, "k")
        .agg(_last_row().alias("last"))
    )
    following = Window.partitionBy(*labels).orderBy("k")
    next_k = F.coalesce(F.lead("k").over(following) - 1, F.lit(last_k))
    spans = per_tick.withColumn("until_k", next_k)
    filled = spans.select(*labels, "last", F.explode(F.sequence(F.col("k"), F.col("until_k"))).alias("k"))
    tick = F.timestamp_add("MICROSECOND", F.col("k") * F.lit(step_us), start_lit)
    return filled.select(tick.alias("tick"), *labels, *[F.col(f"last.{m}").alias(m) for m in MEASURES])


def readings_to_samples(readings: DataFrame) -> DataFrame:
    """Three metric samples per reading (vehicles, speed, occupancy) under its labels."""
    wide = readings.select(
        "seq", *LABELS, *[F.col(m).cast("double").alias(METRIC_OF_MEASURE[m]) for m in MEASURES]
    )
    return wide.unpivot(["seq", *LABELS], list(METRIC_OF_MEASURE.values()), "metric", "value")


def _part(c: str) -> "F.Column":
    """A name part: the text as is, or empty text for null."""
    return F.coalesce(F.col(c), F.lit(""))


def series_names(readings: DataFrame) -> DataFrame:
    """Display names per distinct (sensor, road, zone, road type): the gauge key and two legends."""
    return (
        readings.select("sensorId", "roadId", "zone", "roadType")
        .distinct()
        .select(
            "sensorId",
            "roadId",
            "zone",
            "roadType",
            F.concat_ws("-", _part("sensorId"), _part("roadId"), _part("zone")).alias("gauge_key"),
            F.concat(_part("zone"), F.lit(" - "), _part("roadId")).alias("zone_legend"),
            F.concat(_part("roadId"), F.lit(" ("), _part("roadType"), F.lit(")")).alias("type_legend"),
        )
    )


def merge_latest(stored: DataFrame, new_readings: DataFrame, labels: list[str] = LABELS) -> DataFrame:
    """Merge new readings into a stored latest-value table (labels, measures, ts, seq).

    A label set's row is inserted, or replaced when a new reading's (ts, seq) is
    greater. Merging the same readings twice changes nothing.
    """
    incoming = timed(new_readings).select(*labels, *MEASURES, "ts", "seq")
    return (
        stored.select(*labels, *MEASURES, "ts", "seq")
        .unionByName(incoming)
        .groupBy(*labels)
        .agg(_last_row().alias("last"))
        .select(*labels, *[F.col(f"last.{m}").alias(m) for m in MEASURES], "last.ts", "last.seq")
    )


def latest_with_seq(readings: DataFrame, labels: list[str] = LABELS) -> DataFrame:
    """Like ``latest_gauges`` but also keeps the winning reading's seq (for later merges)."""
    return (
        timed(readings)
        .groupBy(*labels)
        .agg(_last_row().alias("last"))
        .select(*labels, *[F.col(f"last.{m}").alias(m) for m in MEASURES], "last.ts", "last.seq")
    )


def write_gauge_version(table: str, gauges: DataFrame, version: int) -> None:
    """Add ``gauges`` to the stored gauge table as version ``version``.

    Each version is its own ``v=<n>`` partition written by an append, which
    commits all of its files or none: an interrupted merge leaves the previous
    version current. Earlier versions stay as history.
    """
    gauges.withColumn("v", F.lit(version)).write.mode("append").partitionBy("v").parquet(table)


def read_gauge_table(spark, table: str) -> DataFrame:
    """The current (newest) version of a stored gauge table."""
    stored = spark.read.parquet(table)
    newest = stored.select(F.max("v")).scalar()
    return stored.filter(F.col("v") == newest).drop("v")


def upsert_latest(spark, table: str, new_readings: DataFrame, labels: list[str] = LABELS) -> None:
    """Merge new readings into the stored latest-value table at ``table`` as its next version.

    The merged table is checkpointed (to the shared checkpoint folder) so the
    new version is written from materialised rows, not by re-reading the
    version it replaces. Merging the same readings again gives the same rows.
    """
    current_version = spark.read.parquet(table).agg(F.max("v")).first()[0]
    merged = merge_latest(read_gauge_table(spark, table), new_readings, labels).checkpoint(eager=True)
    write_gauge_version(table, merged, current_version + 1)
