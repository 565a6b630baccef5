"""Reading predicates: congestion and traffic regime."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Congestion: mean speed below 30 km/h while the detector is covered more than half the time.
CONGESTED_SPEED_BELOW = 30.0
CONGESTED_OCCUPANCY_ABOVE = 50.0
# Traffic regime: more than 80 vehicles in a reading is heavy traffic.
HEAVY_ABOVE = 80


def real(c: Column | str) -> Column:
    """The value, or null where it is NaN (Spark orders NaN above every number)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def is_congested(
    speed: Column | str = "averageSpeed",
    occupancy: Column | str = "occupancyRate",
    speed_below: float = CONGESTED_SPEED_BELOW,
    occupancy_above: float = CONGESTED_OCCUPANCY_ABOVE,
) -> Column:
    """True when speed < bound and occupancy > bound, both strict; null or NaN gives false."""
    s, o = real(speed), real(occupancy)
    return F.coalesce((s < F.lit(speed_below)) & (o > F.lit(occupancy_above)), F.lit(False))


def congested_filter(
    speed: Column | str = "averageSpeed",
    occupancy: Column | str = "occupancyRate",
    speed_below: float = CONGESTED_SPEED_BELOW,
    occupancy_above: float = CONGESTED_OCCUPANCY_ABOVE,
) -> Column:
    """``is_congested`` as a filter condition.

    The two bounds are plain comparisons on the columns, so they reach the
    Parquet scan as pushed filters and skip row groups; NaN is excluded after.
    """
    s = F.col(speed) if isinstance(speed, str) else speed
    o = F.col(occupancy) if isinstance(occupancy, str) else occupancy
    return (s < F.lit(speed_below)) & (o > F.lit(occupancy_above)) & ~F.isnan(s) & ~F.isnan(o)


def regime(count: Column | str = "vehicleCount", heavy_above: int = HEAVY_ABOVE) -> Column:
    """'heavy' above the bound, 'free' at or below it, null for a null count."""
    c = F.col(count) if isinstance(count, str) else count
    return F.when(c > heavy_above, F.lit("heavy")).when(c.isNotNull(), F.lit("free"))
