"""Readings grouped by event time: per day, per hour, per hour of day, per scheduled run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.predicates import is_congested, real
from roadpulse.functions.timefmt import floor_ntz, ntz_from_micros, ntz_micros, parse_event_time, seconds_between

HOUR = 3600
DAY = 86400


def with_event_ts(readings: DataFrame, name: str = "ts") -> DataFrame:
    """Add the parsed event time (null where ``eventTime`` is not a usable local time)."""
    return readings.withColumn(name, parse_event_time("eventTime"))


def timed(readings: DataFrame) -> DataFrame:
    """Readings with a usable event time, ``ts`` added."""
    return with_event_ts(readings).filter(F.col("ts").isNotNull())


def daily_road_speed(readings: DataFrame) -> DataFrame:
    """Road speed table split by event date."""
    return (
        timed(readings)
        .withColumn("dt", F.to_date("ts"))
        .groupBy("dt", "roadId")
        .agg(F.avg(real("averageSpeed")).alias("avg_speed"), F.count("roadId").alias("event_count"))
    )


def hourly_road_volume(readings: DataFrame) -> DataFrame:
    """Vehicles, readings and mean speed per road and event-time hour; late rows count in their hour."""
    return (
        timed(readings)
        .filter(F.col("roadId").isNotNull())
        .withColumn("hour", floor_ntz("ts", HOUR))
        .groupBy("roadId", "hour")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum("vehicleCount").cast("bigint").alias("vehicles"),
            F.avg(real("averageSpeed")).alias("avg_speed"),
        )
    )


def hour_of_day_profile(readings: DataFrame) -> DataFrame:
    """Mean vehicles and congested share per zone and local hour of day."""
    return (
        timed(readings)
        .withColumn("hour", F.hour("ts"))
        .groupBy("zone", "hour")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("vehicleCount").alias("mean_vehicles"),
            F.avg(is_congested().cast("double")).alias("congested_share"),
        )
    )


# Lateness buckets: name and upper bound in seconds (exclusive); 'ahead' is negative lateness.
LATENESS_BUCKETS = [("ahead", 0), ("under_1m", 60), ("under_1h", HOUR), ("under_1d", DAY), ("over_1d", None)]


def arrival_lateness(readings: DataFrame) -> DataFrame:
    """How long after their event time readings land, in fixed buckets (all six always present).

    One global aggregate computes every bucket's count and maximum, then an
    unpivot turns it into rows, so empty buckets appear without any join.
    """
    with_ts = with_event_ts(readings)
    lateness = seconds_between(F.col("ingested_at"), F.col("ts"))
    bucket = F.when(F.col("ts").isNull(), F.lit("no_time"))
    for name, bound in LATENESS_BUCKETS:
        bucket = bucket.when(lateness < bound, F.lit(name)) if bound is not None else bucket.otherwise(F.lit(name))
    names = [n for n, _ in LATENESS_BUCKETS] + ["no_time"]
    tagged = with_ts.select(bucket.alias("bucket"), lateness.alias("lateness"))
    stats = tagged.agg(
        *[
            F.struct(
                F.count_if(F.col("bucket") == name).alias("readings"),
                F.max(F.when(F.col("bucket") == name, F.col("lateness"))).alias("max_seconds"),
            ).alias(name)
            for name in names
        ]
    )
    return stats.unpivot([], names, "bucket", "s").select(
        "bucket", F.col("s.readings").alias("readings"), F.col("s.max_seconds").alias("max_seconds")
    )


def schedule_slot(ts: str = "ts", first_hour: int = 5) -> "F.Column":
    """The first run strictly after ``ts`` of a schedule at 00:00 and every hour from ``first_hour``.

    The next full hour after ``ts`` is the slot unless it falls in the quiet
    hours 01:00 to ``first_hour - 1``, which roll over to ``first_hour``:00 the same day.
    """
    next_hour = ntz_from_micros((F.floor(ntz_micros(ts) / F.lit(HOUR * 1_000_000)) + 1) * F.lit(HOUR * 1_000_000))
    quiet = F.hour(next_hour).between(1, first_hour - 1)
    morning = F.timestamp_add("HOUR", F.lit(first_hour), floor_ntz(next_hour, DAY))
    return F.when(quiet, morning).otherwise(next_hour)


def scheduled_zone_stats(readings: DataFrame, first_hour: int = 5) -> DataFrame:
    """Zone totals as each scheduled run would see them, cumulative over history.

    Readings are first reduced to one partial row per (slot, zone); the running
    totals are then a window over that small table, never over raw readings.
    """
    per_slot = (
        timed(readings)
        .withColumn("slot", schedule_slot("ts", first_hour))
        .withColumn("occ", real("occupancyRate"))
        .groupBy("slot", "zone")
        .agg(
            F.sum("vehicleCount").alias("vehicles"),
            F.sum("occ").alias("occ_sum"),
            F.count("occ").alias("occ_n"),
        )
    )
    upto = Window.partitionBy("zone").orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_slot.select(
        "slot",
        "zone",
        F.sum("vehicles").over(upto).cast("bigint").alias("total_vehicles"),
        F.try_divide(F.sum("occ_sum").over(upto), F.sum("occ_n").over(upto)).alias("avg_occupancy"),
    )


def daily_zone_congestion(readings: DataFrame) -> DataFrame:
    """Congested share of readings per zone and event date: the congestion-rate KPI over time."""
    return (
        timed(readings)
        .withColumn("dt", F.to_date("ts"))
        .groupBy("dt", "zone")
        .agg(F.count(F.lit(1)).alias("readings"), F.count_if(is_congested()).alias("congested"))
        .withColumn("rate", F.col("congested") / F.col("readings"))
    )
