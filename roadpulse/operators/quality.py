"""Data-quality operators: redeliveries, label spellings and road-type consistency."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.timefmt import parse_event_time
from roadpulse.schema import ROAD_TYPES, WIRE_FIELDS, ZONES


def dedup_redelivered_readings(readings: DataFrame) -> DataFrame:
    """Keep the first arrival (least seq) of each distinct reading.

    Readings are equal when all eight wire fields are equal (null equals null,
    NaN equals NaN: Spark's grouping normalises both). One aggregate with
    map-side combining; no window over a whole group.
    """
    first = F.min(F.struct("seq", "ingested_at")).alias("first")
    return readings.groupBy(*WIRE_FIELDS).agg(first).select(
        F.col("first.seq").alias("seq"), *WIRE_FIELDS, F.col("first.ingested_at").alias("ingested_at")
    )


def road_type_consistency(readings: DataFrame) -> DataFrame:
    """Per road: how many road types its readings claim, the dominant one and its share."""
    per_type = (
        readings.filter(F.col("roadId").isNotNull() & F.col("roadType").isNotNull())
        .groupBy("roadId", "roadType")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Most frequent first, then the smallest type: min over (-count, type).
    return (
        per_type.groupBy("roadId")
        .agg(
            F.count(F.lit(1)).alias("types"),
            F.min(F.struct((-F.col("n")).alias("neg"), F.col("roadType"))).alias("main"),
            F.sum("n").alias("rows"),
        )
        .select(
            "roadId",
            "types",
            F.col("main.roadType").alias("main_type"),
            (-F.col("main.neg") / F.col("rows")).alias("main_share"),
        )
    )


def fold_label(text: str | None) -> str | None:
    """Comparison form of a label: Unicode NFKC, outer white space removed, case-folded."""
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).strip().casefold()


def _fold_udf():
    """Vectorised ``fold_label`` as a pandas UDF.

    Built inside a function so the worker code is shipped by value and executors
    need nothing of this package installed.
    """

    def fold(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        return values.map(lambda t: None if t is None else ud.normalize("NFKC", t).strip().casefold())

    return F.pandas_udf(fold, T.StringType())


def canonical_value(folded: "F.Column", domain: list[str]) -> "F.Column":
    """The domain value whose fold equals ``folded``, else null."""
    result = F.lit(None).cast("string")
    for value in domain:
        result = F.when(folded == F.lit(fold_label(value)), F.lit(value)).otherwise(result)
    return result


def canonical_labels(readings: DataFrame) -> DataFrame:
    """Every raw zone and road-type spelling with its canonical value (or null) and reading count.

    Readings are first counted per distinct raw value; the Unicode folding (NFKC
    has no Spark built-in) then runs as a vectorised pandas UDF over those few
    distinct values only, never per reading.
    """
    stacked = readings.select(
        F.explode(
            F.array(
                F.struct(F.lit("zone").alias("field"), F.col("zone").alias("raw")),
                F.struct(F.lit("roadType").alias("field"), F.col("roadType").alias("raw")),
            )
        ).alias("label")
    ).select("label.*")
    counts = stacked.filter(F.col("raw").isNotNull()).groupBy("field", "raw").agg(F.count(F.lit(1)).alias("readings"))
    folded = _fold_udf()(F.col("raw"))
    canonical = F.when(F.col("field") == "zone", canonical_value(F.col("_folded"), ZONES)).otherwise(
        canonical_value(F.col("_folded"), ROAD_TYPES)
    )
    return (
        counts.withColumn("_folded", folded)
        .select("field", "raw", canonical.alias("canonical"), "readings")
    )


def sensor_label_drift(readings: DataFrame, installs: DataFrame) -> DataFrame:
    """Per sensor and registry entry: how many readings carry another road, zone or type than the entry.

    An entry holds from its day until the sensor's next one; of several entries
    of a day the last one counts. Readings without a usable time are left out,
    those from before the first entry have a null ``install_id``. Missing labels
    never differ, nor do spellings with the same ``fold_label``.

    Readings are counted per sensor, day and labels before the join, so a busy
    sensor sends few rows to it, and labels are folded once per distinct set.
    """
    labels = ["roadId", "zone", "roadType"]
    counted = (
        readings.withColumn("dt", F.to_date(parse_event_time("eventTime")))
        .filter(F.col("sensorId").isNotNull() & F.col("dt").isNotNull())
        .groupBy("sensorId", "dt", *labels)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    entries = (
        installs.groupBy(F.col("sensorId").alias("installed"), "installed_on")
        .agg(F.max(F.struct("install_id", *labels)).alias("entry"))
        .withColumn("until", F.lead("installed_on").over(Window.partitionBy("installed").orderBy("installed_on")))
    )
    holds = (
        (F.col("sensorId") == F.col("installed"))
        & (F.col("dt") >= F.col("installed_on"))
        & (F.col("until").isNull() | (F.col("dt") < F.col("until")))
    )
    per_entry = (
        counted.join(entries, holds, "left")
        .groupBy("sensorId", "entry", *labels)
        .agg(F.sum("n").alias("n"))
    )
    fold = _fold_udf()
    other = {c: F.coalesce(fold(F.col(c)) != fold(F.col(f"entry.{c}")), F.lit(False)) for c in labels}
    compared = per_entry.select("sensorId", F.col("entry.install_id").alias("install_id"), "n", *(d.alias(c) for c, d in other.items()))

    def differing(condition: Column) -> Column:
        return F.when(F.col("install_id").isNotNull(), F.sum(F.when(condition, F.col("n")).otherwise(0)))

    return (
        compared.groupBy("sensorId", "install_id")
        .agg(
            F.sum("n").alias("readings"),
            differing(F.col("roadId")).alias("other_road"),
            differing(F.col("zone")).alias("other_zone"),
            differing(F.col("roadType")).alias("other_type"),
            differing(F.col("roadId") | F.col("zone") | F.col("roadType")).alias("drifted"),
        )
        .withColumn("share", F.col("drifted") / F.col("readings"))
    )


def sensor_health(readings: DataFrame) -> DataFrame:
    """Per sensor: readings, event-time span, unusable times, out-of-domain readings and redeliveries.

    A reading is out of domain when its zone or road type is not a known value,
    its count is outside 0-119, or a measure is NaN, negative or an occupancy
    over 100. Redeliveries are readings minus distinct readings (all eight wire
    fields equal). Stuck or chatty devices stand out by count, span and shares.
    """
    sp, oc, vc = F.col("averageSpeed"), F.col("occupancyRate"), F.col("vehicleCount")
    out_of_domain = (
        (F.col("zone").isNotNull() & ~F.col("zone").isin(ZONES))
        | (F.col("roadType").isNotNull() & ~F.col("roadType").isin(ROAD_TYPES))
        | (vc.isNotNull() & ~vc.between(0, 119))
        | F.isnan(sp) | F.isnan(oc) | (sp < 0) | (oc < 0) | (oc > 100)
    )
    ts = parse_event_time("eventTime")
    per_reading = (
        readings.filter(F.col("sensorId").isNotNull())
        .groupBy(*WIRE_FIELDS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.first(ts).alias("ts"),
            F.first(F.coalesce(out_of_domain, F.lit(False))).alias("bad"),
        )
    )
    return per_reading.groupBy("sensorId").agg(
        F.sum("copies").alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum(F.when(F.col("ts").isNull(), F.col("copies")).otherwise(0)).alias("no_time"),
        F.sum(F.when(F.col("bad"), F.col("copies")).otherwise(0)).alias("out_of_domain"),
        (F.sum("copies") - F.count(F.lit(1))).alias("redeliveries"),
    )
