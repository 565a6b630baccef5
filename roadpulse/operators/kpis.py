"""Batch KPIs over readings: the road speed table, zone totals and congestion.

All of these are single aggregations with partial (map-side) aggregation, so a
hot road or zone only ever ships one partial row per task across the shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from datetime import datetime
from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.predicates import (
    CONGESTED_OCCUPANCY_ABOVE,
    CONGESTED_SPEED_BELOW,
    HEAVY_ABOVE,
    congested_filter,
    is_congested,
    real,
    regime,
)
from roadpulse.functions.timefmt import ntz_literal, parse_event_time
from roadpulse.schema import ROAD_TYPES, WIRE_FIELDS, ZONES
from roadpulse.sources.raw_zone import json_files, raw_readings
from roadpulse.sources.runs import Run, finished_runs, read_runs

LOG = logging.getLogger(__name__)


def zone_stats(readings: DataFrame) -> DataFrame:
    """Per zone value: total vehicles and mean occupancy (NaN and null left out)."""
    return readings.groupBy("zone").agg(
        F.sum("vehicleCount").cast("bigint").alias("total_vehicles"),
        F.avg(real("occupancyRate")).alias("avg_occupancy"),
    )


def road_speed_stats(readings: DataFrame) -> DataFrame:
    """Per road: unweighted mean speed (NaN and null left out) and its reading count."""
    return readings.groupBy("roadId").agg(
        F.avg(real("averageSpeed")).alias("avg_speed"),
        F.count("roadId").alias("event_count"),
    )


def filter_congested(
    readings: DataFrame,
    speed: float = CONGESTED_SPEED_BELOW,
    occupancy: float = CONGESTED_OCCUPANCY_ABOVE,
) -> DataFrame:
    """Readings with speed below and occupancy above the bounds (both strict)."""
    return readings.filter(congested_filter("averageSpeed", "occupancyRate", speed, occupancy))


def congestion_listing(readings: DataFrame) -> DataFrame:
    """Congested readings as the batch job lists them."""
    return filter_congested(readings).select("eventTime", "roadId", "zone", "averageSpeed", "occupancyRate")


def traffic_regime(readings: DataFrame, heavy_above: int = HEAVY_ABOVE) -> DataFrame:
    """Each reading labelled 'heavy' or 'free' by its vehicle count."""
    return readings.select("seq", "vehicleCount", regime("vehicleCount", heavy_above).alias("regime"))


def congestion_rate(readings: DataFrame, by: str = "zone") -> DataFrame:
    """Congested readings over all readings, per group."""
    return (
        readings.groupBy(by)
        .agg(
            F.count_if(is_congested()).alias("congested"),
            F.count(F.lit(1)).alias("total"),
        )
        .withColumn("rate", F.col("congested") / F.col("total"))
    )


def top_congested_roads(readings: DataFrame, k: int = 5) -> DataFrame:
    """The k roads with the most congested readings, ties by road id."""
    counts = (
        filter_congested(readings)
        .filter(F.col("roadId").isNotNull())
        .groupBy("roadId")
        .agg(F.count(F.lit(1)).alias("congested"))
    )
    # orderBy + limit plans as a per-task top-k merged once (TakeOrderedAndProject);
    # only k rows reach the final numbering.
    top = counts.orderBy(F.desc("congested"), F.asc("roadId")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("congested"), F.asc("roadId")))
    return top.select(rank.alias("rank"), "roadId", "congested")


def run_report(readings: DataFrame) -> DataFrame:
    """One-row summary of a run: counts, congestion rate and event-time span."""
    ts = parse_event_time("eventTime")
    return readings.agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("roadId").alias("roads"),
        F.countDistinct("zone").alias("zones"),
        F.count_if(is_congested()).alias("congested"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
    ).select(
        "readings",
        "roads",
        "zones",
        "congested",
        F.try_divide(F.col("congested").cast("double"), F.col("readings")).alias("congestion_rate"),
        "first_ts",
        "last_ts",
    )


def preview(readings: DataFrame, n: int = 5, order_by: str = "seq") -> DataFrame:
    """The first n rows in ``order_by`` order (a distributed top-n, not a sort of everything)."""
    return readings.orderBy(F.asc(order_by)).limit(n)


def audit_readings(readings: DataFrame) -> DataFrame:
    """Violations per domain rule of a reading, always one row per rule."""
    vc, sp, oc = F.col("vehicleCount"), F.col("averageSpeed"), F.col("occupancyRate")
    numbers_real = vc.isNotNull() & sp.isNotNull() & oc.isNotNull() & ~F.isnan(sp) & ~F.isnan(oc)
    heavy_ok = sp.between(5, 39) & oc.between(70, 99)
    free_ok = sp.between(50, 119) & oc.between(0, 49)
    rules = {
        "missing_field": F.greatest(*[F.col(c).isNull() for c in WIRE_FIELDS]),
        "unknown_zone": F.col("zone").isNotNull() & ~F.col("zone").isin(ZONES),
        "unknown_road_type": F.col("roadType").isNotNull() & ~F.col("roadType").isin(ROAD_TYPES),
        "count_out_of_range": vc.isNotNull() & ~vc.between(0, 119),
        "bad_measure": F.isnan(sp) | F.isnan(oc) | (sp < 0) | (oc < 0) | (oc > 100),
        "regime_mismatch": numbers_real & F.when(vc > HEAVY_ABOVE, ~heavy_ok).otherwise(~free_ok),
    }
    counts = readings.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])
    return counts.unpivot([], list(rules), "rule", "violations")


def validate_zone_stats(readings: DataFrame, saved: DataFrame) -> DataFrame:
    """Saved zone totals against totals recomputed from readings, per zone on either side.

    ``ok`` needs the zone on both sides and the same total; two totals are also
    the same when neither has a count.
    """
    raw = readings.groupBy("zone").agg(F.sum("vehicleCount").cast("bigint").alias("raw_vehicles")).withColumn("in_raw", F.lit(True))
    kept = saved.select(
        F.col("zone").alias("saved_zone"), F.col("total_vehicles").alias("saved_vehicles"), F.lit(True).alias("in_saved")
    )
    joined = raw.join(kept, raw["zone"].eqNullSafe(kept["saved_zone"]), "full_outer")
    found = F.col("in_raw").isNotNull() & F.col("in_saved").isNotNull()
    return joined.select(
        F.when(F.col("in_raw"), F.col("zone")).otherwise(F.col("saved_zone")).alias("zone"),
        "raw_vehicles",
        "saved_vehicles",
        (found & F.col("raw_vehicles").eqNullSafe(F.col("saved_vehicles"))).alias("ok"),
    )


def mismatches(report: DataFrame, per_message: int = 100) -> Iterator[str]:
    """Messages that name every zone of a validation report that is not ok, up to ``per_message`` in each."""
    zones = (row["zone"] for row in report.filter(~F.col("ok")).select("zone").orderBy("zone").toLocalIterator())
    while names := list(islice(zones, per_message)):
        yield f"saved zone table does not match the raw zone for {len(names)} zone(s): {names}"


def require_valid(report: DataFrame) -> None:
    """Log every zone of a validation report that is not ok and raise if there is one."""
    messages = 0
    for messages, text in enumerate(mismatches(report), 1):
        LOG.error(text)
        first = text if messages == 1 else first
    if messages:
        raise RuntimeError(first + (" (more in the log)" if messages > 1 else ""))


def zone_partials(readings: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Mergeable per-zone partial sums: vehicles and occupancy sums and counts."""
    occ = real("occupancyRate")
    return readings.groupBy(*(by or []), "zone").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("vehicleCount").cast("bigint").alias("vehicles"),
        F.count("vehicleCount").alias("vehicles_n"),
        F.sum(occ).alias("occupancy_sum"),
        F.count(occ).alias("occupancy_n"),
    )


def totals_from_partials(partials: DataFrame) -> DataFrame:
    """Zone totals (total vehicles, mean occupancy) from partial sums of any granularity."""
    merged = partials.groupBy("zone").agg(
        F.sum("readings").alias("readings"),
        F.sum("vehicles").alias("vehicles"),
        F.sum("vehicles_n").alias("vehicles_n"),
        F.sum("occupancy_sum").alias("occupancy_sum"),
        F.sum("occupancy_n").alias("occupancy_n"),
    )
    return merged.filter(F.col("readings") > 0).select(
        "zone",
        F.when(F.col("vehicles_n") > 0, F.col("vehicles")).cast("bigint").alias("total_vehicles"),
        F.try_divide(F.col("occupancy_sum"), F.col("occupancy_n")).alias("avg_occupancy"),
    )


SUMS_SCHEMA = (
    "zone string, readings bigint, vehicles bigint, vehicles_n bigint, occupancy_sum double, occupancy_n bigint"
)


def update_zone_totals(spark, store: str, files: DataFrame | Callable[[datetime, datetime], DataFrame]) -> None:
    """Fold raw files not seen before into the zone totals kept at ``store``.

    First the paths alone are compared with those read before. Then only files
    last changed since the oldest new one are opened, and no file if none is
    new. ``files`` is a table of files or, for a folder, a function that gives
    the files changed between two local times (``raw_zone.folder_files``).

    An update adds one row of sums per zone and the paths it has read. One that
    breaks off at any point is done again in full by the next.
    """
    between = files if callable(files) else lambda first, last: files.filter(F.col("modified_at").between(ntz_literal(first), ntz_literal(last)))
    done = read_runs(spark, store, "paths", "path string").select("path")
    listed = json_files(between(datetime.min, datetime.max)).select("path", "modified_at").join(done, "path", "left_anti")
    first, last = listed.agg(F.min("modified_at"), F.max("modified_at")).first()
    if first is None:
        return
    new_files = json_files(between(first, last)).join(done, "path", "left_anti")
    run = Run(spark, store, int(finished_runs(spark, store).agg(F.coalesce(F.max("number") + 1, F.lit(0))).first()[0]))
    run.write(new_files.select("path"), "paths")
    # The sums cover the paths just saved, also when more files have landed since.
    taken = spark.read.parquet(run.path("paths"))
    run.write(zone_partials(raw_readings(new_files.join(taken, "path", "left_semi"))), "sums")
    run.finish()


def read_zone_totals(spark, store: str) -> DataFrame:
    """Zone totals from a store kept by ``update_zone_totals``."""
    return totals_from_partials(read_runs(spark, store, "sums", SUMS_SCHEMA))
