"""Zone totals per day, saved at midnight and corrected as late readings land.

The table knows two times: the day on which traffic passed, and the midnight run
that took a reading. A run reads only readings that landed since the last one and
writes only the days they touch, so a day has one version for each run that
changed it, and the latest one counts. The figure that the day's own midnight run
published is kept beside the corrected one.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.timefmt import ntz_literal
from roadpulse.operators.kpis import zone_partials
from roadpulse.operators.timeseries import timed
from roadpulse.sources.runs import Run, finished_runs, read_runs

SUMS = ["readings", "vehicles", "vehicles_n", "occupancy_sum", "occupancy_n"]
DAYS = (
    "dt date, zone string, readings bigint, vehicles bigint, vehicles_n bigint, occupancy_sum double, occupancy_n bigint, "
    "first_vehicles bigint, changed_on date"
)


def _saved_days(spark: SparkSession, store: str) -> DataFrame:
    """Every day's rows as the last run that wrote the day left them."""
    rows = read_runs(spark, store, "days", DAYS)
    newest = rows.groupBy("dt").agg(F.max("number").alias("number"))
    return rows.join(newest, ["dt", "number"], "left_semi").drop("number")


def correct_daily_totals(spark: SparkSession, store: str, readings: DataFrame, until: date) -> None:
    """The run at 00:00 of ``until``: take the readings that landed before it and no earlier run took.

    ``readings`` are landed readings with ``ingested_at``; the filter on it
    reaches the scan. Midnights missed since the last run are made up for: each
    reading counts from the first midnight after it landed. Repeating a run
    changes nothing.
    """
    last = finished_runs(spark, store).agg(F.max("number")).first()[0]
    if last is not None and last >= until.toordinal():
        return
    landed = readings.filter(F.col("ingested_at") < ntz_literal(datetime.combine(until, datetime.min.time())))
    ended = F.lit(False)
    if last is not None:
        before = date.fromordinal(last)
        landed = landed.filter(F.col("ingested_at") >= ntz_literal(datetime.combine(before, datetime.min.time())))
        # Days that had their own midnight run since have a first figure now, late readings or not.
        ended = F.col("dt").between(F.lit(before), F.lit(until - timedelta(days=1)))
    taken_on = F.date_add(F.to_date("ingested_at"), 1)
    arrived = zone_partials(timed(landed).withColumns({"dt": F.to_date("ts"), "taken_on": taken_on}), ["dt", "taken_on"])
    saved = _saved_days(spark, store)
    touched = arrived.select("dt").union(saved.filter(ended).select("dt")).distinct()
    known = saved.join(touched, "dt", "left_semi").withColumn("taken_on", F.lit(None).cast("date"))
    # Part of a row's total when the run at the end of its day was over.
    own_run = F.date_add("dt", 1)
    in_first = F.col("taken_on").isNull() | (F.col("taken_on") <= own_run)
    merged = known.unionByName(arrived, allowMissingColumns=True).groupBy("dt", "zone").agg(
        *[F.sum(c).alias(c) for c in SUMS],
        F.sum(F.when(in_first & (F.col("vehicles_n") > 0), F.col("vehicles"))).alias("first_now"),
        F.max("first_vehicles").alias("first_saved"),
        F.max(F.coalesce("taken_on", "changed_on")).alias("changed_on"),
    )
    had_first = own_run <= F.lit(before) if last is not None else F.lit(False)
    first = F.when(had_first, F.col("first_saved")).when(own_run <= F.lit(until), F.col("first_now"))
    run = Run(spark, store, until.toordinal())
    run.write(merged.select("dt", "zone", *SUMS, first.alias("first_vehicles"), "changed_on"), "days")
    run.finish()


def read_daily_totals(spark: SparkSession, store: str) -> DataFrame:
    """The corrected totals of every day and zone, with the vehicles first published and the last run that added readings."""
    return _saved_days(spark, store).select(
        "dt",
        "zone",
        "readings",
        F.when(F.col("vehicles_n") > 0, F.col("vehicles")).alias("total_vehicles"),
        F.try_divide("occupancy_sum", "occupancy_n").alias("avg_occupancy"),
        "first_vehicles",
        "changed_on",
    )
