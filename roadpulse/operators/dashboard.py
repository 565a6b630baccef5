"""Live-panel operators over scraped metric samples.

A series is (metric, roadId, zone, roadType, instance, job); nulls are label
values like any other. "Now" is always a parameter, by default the greatest
``scraped_at`` as a scalar subquery, never the wall clock. NaN samples are
staleness markers: a series whose latest sample is NaN is absent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.timefmt import floor_instant_seconds
from roadpulse.operators.ordered import consecutive_pairs
from roadpulse.schema import SAMPLE_LABELS, SERIES

LOOKBACK = "INTERVAL 5 MINUTES"
# Panel thresholds: base band, then (from value, band) steps, each inclusive upward.
BANDS = {
    "traffic_vehicles": ("green", [(50, "yellow"), (80, "red")]),
    "traffic_speed": ("red", [(30, "yellow"), (50, "green")]),
    "traffic_occupancy": ("green", [(50, "yellow"), (70, "orange"), (85, "red")]),
}
CONGESTED_COUNT_BANDS = ("green", [(1, "orange"), (3, "red")])
STATUS_NAMES = ("Fluide", [(1, "Modéré"), (3, "Critique")])


def latest_instant(samples: DataFrame) -> Column:
    """The greatest scrape time, as a scalar subquery evaluated once."""
    return samples.select(F.max("scraped_at")).scalar()


def trailing_range(samples: DataFrame, end: Column | None = None, span: str = LOOKBACK) -> DataFrame:
    """Samples with end - span <= scraped_at <= end (both ends kept)."""
    end = latest_instant(samples) if end is None else end
    return samples.filter(F.col("scraped_at").between(end - F.expr(span), end))


def select_metric(samples: DataFrame, name: str, below: float | None = None, above: float | None = None) -> DataFrame:
    """One metric's samples, optionally compared with constants (strict); NaN never passes."""
    cond = (F.col("metric") == name) & ~F.isnan("value")
    if below is not None:
        cond = cond & (F.col("value") < below)
    if above is not None:
        cond = cond & (F.col("value") > above)
    return samples.filter(cond)


def instant_vector(samples: DataFrame, at: Column | None = None, span: str = LOOKBACK) -> DataFrame:
    """Each series' value at ``at``: its latest sample in (at - span, at], absent if NaN.

    Duplicate rows are identical, so they never change the latest sample.
    """
    at = latest_instant(samples) if at is None else at
    window = samples.filter((F.col("scraped_at") > at - F.expr(span)) & (F.col("scraped_at") <= at))
    return (
        window.groupBy(*SERIES)
        .agg(F.max(F.struct("scraped_at", "value")).alias("last"))
        .select(*SERIES, F.col("last.value").alias("value"))
        .filter(~F.isnan("value"))
    )


def last_not_null(samples: DataFrame) -> DataFrame:
    """Each series reduced to its last real (non-NaN) value and when it was scraped."""
    return (
        samples.filter(~F.isnan("value"))
        .groupBy(*SERIES)
        .agg(F.max(F.struct("scraped_at", "value")).alias("last"))
        .select(*SERIES, F.col("last.scraped_at").alias("last_at"), F.col("last.value").alias("value"))
    )


def band(value: Column, scale: tuple[str, list[tuple[float, str]]]) -> Column:
    """Severity band of a value on a threshold scale; null stays null."""
    base, steps = scale
    result = F.lit(base)
    for bound, name in steps:
        result = F.when(value >= bound, F.lit(name)).otherwise(result)
    return F.when(value.isNotNull(), result)


def threshold_bands(samples: DataFrame, at: Column | None = None) -> DataFrame:
    """Every current series value with the colour band of its metric's scale."""
    current = instant_vector(samples, at)
    banded = F.lit(None).cast("string")
    for metric, scale in BANDS.items():
        banded = F.when(F.col("metric") == metric, band(F.col("value"), scale)).otherwise(banded)
    return current.withColumn("band", banded)


def _metric_values(samples: DataFrame, metric: str, at: Column | None) -> DataFrame:
    """Current values of one metric's series; "now" is taken over all samples, not just this metric's."""
    at = latest_instant(samples) if at is None else at
    return instant_vector(samples.filter(F.col("metric") == metric), at).drop("metric")


def congested_series(samples: DataFrame, at: Column | None = None) -> DataFrame:
    """Label sets with speed < 30 and occupancy > 50 at the same instant (speed kept)."""
    at = latest_instant(samples) if at is None else at
    speed = _metric_values(samples, "traffic_speed", at).filter(F.col("value") < 30)
    occupancy = _metric_values(samples, "traffic_occupancy", at).filter(F.col("value") > 50)
    cond = [speed[c].eqNullSafe(occupancy[c]) for c in SAMPLE_LABELS]
    return speed.join(occupancy, cond, "left_semi").select(*SAMPLE_LABELS, F.col("value").alias("speed"))


def vehicles_by_zone(samples: DataFrame, at: Column | None = None) -> DataFrame:
    """Sum of current vehicle values per zone."""
    return _metric_values(samples, "traffic_vehicles", at).groupBy("zone").agg(F.sum("value").alias("vehicles"))


def zone_share(samples: DataFrame, at: Column | None = None) -> DataFrame:
    """Each zone's percentage of all current vehicles (null when the total is 0)."""
    per_zone = vehicles_by_zone(samples, at)
    total = per_zone.select(F.sum("vehicles")).scalar()
    return per_zone.withColumn("percent", F.try_divide(F.col("vehicles") * 100.0, F.nullif(total, F.lit(0.0))))


def speed_by_road_type(samples: DataFrame, at: Column | None = None) -> DataFrame:
    """Plain mean of current speed values per road type, each series once."""
    return _metric_values(samples, "traffic_speed", at).groupBy("roadType").agg(F.avg("value").alias("avg_speed"))


def top_series(samples: DataFrame, k: int = 5, at: Column | None = None) -> DataFrame:
    """The k vehicle series with the highest current value; ties by labels (nulls first)."""
    current = _metric_values(samples, "traffic_vehicles", at)
    order = [F.desc("value")] + [F.asc_nulls_first(c) for c in SAMPLE_LABELS]
    top = current.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *SAMPLE_LABELS, "value")


def top_series_table(top: DataFrame) -> DataFrame:
    """The top-five panel as displayed: labels and value renamed, rank order kept."""
    return top.orderBy("rank").select(
        F.col("roadId").alias("Route"),
        F.col("roadType").alias("Type"),
        F.col("zone").alias("Zone"),
        F.col("value").alias("Véhicules"),
    )


def series_summary(samples: DataFrame, end: Column | None = None, span: str = LOOKBACK) -> DataFrame:
    """Legend figures per label set over the trailing range: vehicles mean/max, speed mean/min."""
    end = latest_instant(samples) if end is None else end
    recent = trailing_range(samples.filter(F.col("metric").isin("traffic_vehicles", "traffic_speed")), end, span)
    distinct = recent.filter(~F.isnan("value")).distinct()
    veh = F.when(F.col("metric") == "traffic_vehicles", F.col("value"))
    spd = F.when(F.col("metric") == "traffic_speed", F.col("value"))
    return distinct.groupBy(*SAMPLE_LABELS).agg(
        F.avg(veh).alias("mean_vehicles"),
        F.max(veh).alias("max_vehicles"),
        F.avg(spd).alias("mean_speed"),
        F.min(spd).alias("min_speed"),
    )


def scrape_gaps(samples: DataFrame, limit_seconds: float = 3.0, interval_seconds: float = 2.0) -> DataFrame:
    """Consecutive scrapes of a series more than ``limit_seconds`` apart, with the scrapes missed."""
    hour_bucket = F.floor(F.unix_micros("scraped_at") / F.lit(3_600_000_000))
    pairs = consecutive_pairs(samples, SERIES, "scraped_at", hour_bucket)
    diff = (F.unix_micros("cur") - F.unix_micros("prev")) / 1_000_000.0
    return pairs.filter(diff > limit_seconds).select(
        *SERIES,
        F.col("prev").alias("gap_start"),
        F.col("cur").alias("gap_end"),
        (F.round(diff / interval_seconds).cast("bigint") - 1).alias("missed"),
    )


def values_at_instants(samples: DataFrame, metrics: list[str], lookback_seconds: int = 300) -> DataFrame:
    """Every series' value at every instant, the way the dashboard evaluates a range query.

    Instants are the distinct scrape times cut to the second. At instant s a
    series holds its latest sample scraped in [s - (lookback - 1) s, s + 1 s).
    Rather than joining samples to instants on an inequality, each sample is
    expanded into the seconds it is the latest for: from its own second until
    the second before the next sample's, and at most ``lookback`` seconds.

    The series is carried as one struct key (struct equality matches null
    labels), so the steps share one partitioning: the next sample comes from a
    window inside (series, hour) and, for the last sample of an hour, from the
    first sample of the series' next non-empty hour via a small per-hour
    summary. Returns (tick, series, value) with NaN (stale) values removed.
    """
    rows = samples.filter(F.col("metric").isin(metrics)).select(
        F.struct(*SERIES).alias("sk"), "scraped_at", "value", floor_instant_seconds("scraped_at").alias("sec")
    )
    # Among samples in the same second the latest wins; keep one row per (series, second).
    per_second = (
        rows.groupBy("sk", "sec")
        .agg(F.max(F.struct("scraped_at", "value")).alias("last"))
        .withColumn("_hour", F.floor(F.unix_seconds("sec") / F.lit(3600)))
    )
    in_hour = Window.partitionBy("sk", "_hour").orderBy("sec")
    local = per_second.withColumn("next_sec", F.lead("sec").over(in_hour))
    firsts = per_second.groupBy("sk", "_hour").agg(F.min("sec").alias("first"))
    following = firsts.select(
        "sk", "_hour", F.lead("first").over(Window.partitionBy("sk").orderBy("_hour")).alias("following_first")
    )
    spans = local.join(following, ["sk", "_hour"], "left").select(
        *[F.col(f"sk.{c}").alias(c) for c in SERIES],
        "sec",
        F.coalesce("next_sec", "following_first").alias("next_sec"),
        F.col("last.value").alias("value"),
    )
    first = F.unix_seconds("sec")
    cap = first + (lookback_seconds - 1)
    last = F.least(F.coalesce(F.unix_seconds("next_sec") - 1, cap), cap)
    expanded = spans.select(*SERIES, "value", F.explode(F.sequence(first, last)).alias("s"))
    instants = samples.select(F.unix_seconds(floor_instant_seconds("scraped_at")).alias("s")).distinct()
    return (
        expanded.join(instants, "s", "left_semi")
        .filter(~F.isnan("value"))
        .select(F.timestamp_seconds("s").alias("tick"), *SERIES, "value")
    )


def or_default(left: DataFrame, fallback: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``left`` plus the ``fallback`` rows whose keys ``on`` have no match in ``left``.

    The dashboard's ``... or vector(0)``: an instant without a congested series
    gets the fallback value instead of a gap.
    """
    missing = fallback.join(left.select(*on), on, "left_anti")
    return left.unionByName(missing)


def congested_at_instants(samples: DataFrame) -> DataFrame:
    """(tick, labels) of every label set that is congested (speed < 30 and occupancy > 50) at an instant."""
    values = values_at_instants(samples, ["traffic_speed", "traffic_occupancy"])
    per_set = values.groupBy("tick", *SAMPLE_LABELS).agg(
        F.max(F.when(F.col("metric") == "traffic_speed", F.col("value"))).alias("speed"),
        F.max(F.when(F.col("metric") == "traffic_occupancy", F.col("value"))).alias("occupancy"),
    )
    return per_set.filter((F.col("speed") < 30) & (F.col("occupancy") > 50)).drop("speed", "occupancy")


def congested_counts(samples: DataFrame, keep_zero: bool) -> DataFrame:
    """Number of congested label sets at every instant."""
    counts = congested_at_instants(samples).groupBy("tick").agg(F.count(F.lit(1)).alias("congested"))
    if not keep_zero:
        return counts
    zeros = samples.select(floor_instant_seconds("scraped_at").alias("tick")).distinct().withColumn(
        "congested", F.lit(0).cast("bigint")
    )
    return or_default(counts, zeros, ["tick"])


def rank_series(samples: DataFrame, metric: str = "traffic_vehicles") -> DataFrame:
    """All series of one metric ranked by value at every instant, ties by labels (nulls first)."""
    values = values_at_instants(samples, [metric]).drop("metric")
    order = Window.partitionBy("tick").orderBy(F.desc("value"), *[F.asc_nulls_first(c) for c in SAMPLE_LABELS])
    return values.select("tick", *SAMPLE_LABELS, "value", F.row_number().over(order).alias("rank"))


def congestion_status(samples: DataFrame, lookback_seconds: int = 300) -> DataFrame:
    """The status panel: congested label sets at the last instant, with its name and colour."""
    last_sec = samples.select(F.max(floor_instant_seconds("scraped_at"))).scalar()
    lo = last_sec - F.expr(f"INTERVAL {lookback_seconds - 1} SECONDS")
    hi = last_sec + F.expr("INTERVAL 1 SECONDS")
    window = samples.filter(
        F.col("metric").isin("traffic_speed", "traffic_occupancy")
        & (F.col("scraped_at") >= lo)
        & (F.col("scraped_at") < hi)
    )
    latest = (
        window.groupBy(*SERIES)
        .agg(F.max(F.struct("scraped_at", "value")).alias("last"))
        .select(*SERIES, F.col("last.value").alias("value"))
        .filter(~F.isnan("value"))
    )
    per_set = latest.groupBy(*SAMPLE_LABELS).agg(
        F.max(F.when(F.col("metric") == "traffic_speed", F.col("value"))).alias("speed"),
        F.max(F.when(F.col("metric") == "traffic_occupancy", F.col("value"))).alias("occupancy"),
    )
    count = per_set.agg(F.count_if((F.col("speed") < 30) & (F.col("occupancy") > 50)).alias("congested"))
    return count.select(
        "congested",
        band(F.col("congested"), STATUS_NAMES).alias("status"),
        band(F.col("congested"), CONGESTED_COUNT_BANDS).alias("band"),
    )
