"""Whole JSON values, links between landing and batch jobs, and tables that outlive a run."""

import datetime as dt
import json
import os

import pytest

from roadpulse.functions.timefmt import parse_event_time
from roadpulse.operators import daily_totals, gauges, kpis
from roadpulse.plans import ingest
from roadpulse.schema import READINGS_SCHEMA

# Invented readings, as a sensor would send them.
ONE = {
    "sensorId": "S-1", "roadId": "R-1", "roadType": "Rue", "zone": "Nord", "vehicleCount": 5,
    "averageSpeed": 40.5, "occupancyRate": 10.0, "eventTime": "2026-03-02T08:00:00",
}
TWO = {**ONE, "zone": "Sud", "vehicleCount": 7}


def records(spark, texts):
    rows = [(b"S-1", text.encode(), 0, i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "key binary, value binary, partition int, offset long")


def files(spark, contents):
    now = dt.datetime(2026, 3, 2, 9)
    rows = [(f"/raw/f{i}.json", now, len(c), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, size_bytes long, content string")


def test_event_time_with_a_line_break_is_not_usable(spark):
    df = spark.createDataFrame([("2026-01-01T08:00:00",), ("2026-01-01T08:00:00\n",)], "t string")
    assert [r[0] for r in df.select(parse_event_time("t")).collect()] == [dt.datetime(2026, 1, 1, 8), None]


def test_zone_with_only_null_counts_is_valid_but_a_missing_one_is_not(spark):
    readings = spark.createDataFrame([("Nord", None, 1.0), ("Sud", 3, 1.0)], "zone string, vehicleCount int, occupancyRate double")
    saved = kpis.zone_stats(readings)
    kpis.require_valid(kpis.validate_zone_stats(readings, saved))
    report = {r["zone"]: r["ok"] for r in kpis.validate_zone_stats(readings, saved.where("zone = 'Sud'")).collect()}
    assert report == {"Nord": False, "Sud": True}
    with pytest.raises(RuntimeError, match="1 zone"):
        kpis.require_valid(kpis.validate_zone_stats(readings, saved.where("zone = 'Sud'")))


def test_resampling_stops_at_the_last_tick_before_an_end_off_the_grid(spark):
    start = dt.datetime(2026, 3, 2)
    rows = [(i, "S", "R", "Rue", "Nord", i, 1.0, 1.0, f"2026-03-02T00:{m:02}:00", start) for i, m in enumerate([5, 19, 23])]
    got = gauges.resample_gauges(spark.createDataFrame(rows, READINGS_SCHEMA), start, start + dt.timedelta(minutes=25), 600)
    assert sorted((r["tick"].minute, r["vehicleCount"]) for r in got.collect()) == [(10, 0), (20, 1)]


def test_every_faulty_zone_is_named(spark, caplog):
    zones = [(f"zone-{i:03}", i) for i in range(230)]
    readings = spark.createDataFrame(zones, "zone string, vehicleCount int")
    report = kpis.validate_zone_stats(readings, spark.createDataFrame([], "zone string, total_vehicles long"))
    with pytest.raises(RuntimeError, match="100 zone"):
        kpis.require_valid(report)
    assert len(caplog.records) == 3
    assert all(zone in caplog.text for zone, _ in zones)


def test_late_readings_correct_a_day_but_not_its_first_figure(spark, tmp_path):
    store, day = str(tmp_path / "days"), dt.datetime(2026, 3, 2)
    # Seq, vehicles, event time and landing time in hours after the start of the day.
    rows = [(1, 5, 8, 8), (2, 7, 9, 30), (3, 1, 30, 31), (4, 2, 10, 80), (5, 4, 100, 81)]
    readings = spark.createDataFrame(
        [(i, "S", "R", "Rue", "Nord", n, 1.0, 10.0, (day + dt.timedelta(hours=e)).isoformat(), day + dt.timedelta(hours=l)) for i, n, e, l in rows],
        READINGS_SCHEMA,
    )

    def after(date):
        daily_totals.correct_daily_totals(spark, store, readings, dt.date(2026, 3, date))
        table = daily_totals.read_daily_totals(spark, store).orderBy("dt").collect()
        return [(r["dt"].day, r["total_vehicles"], r["first_vehicles"], r["changed_on"].day) for r in table]

    assert after(3) == [(2, 5, 5, 3)]
    assert after(4) == [(2, 12, 5, 4), (3, 1, 1, 4)]
    assert after(4) == after(3) == [(2, 12, 5, 4), (3, 1, 1, 4)]
    assert after(6) == [(2, 14, 5, 6), (3, 1, 1, 4), (6, 4, None, 6)]
    # A day without late readings still gets its first figure from its own midnight run.
    assert after(7) == [(2, 14, 5, 6), (3, 1, 1, 4), (6, 4, 4, 6)]
    touched = spark.read.parquet(f"{store}/days").groupBy("dt").agg({"run": "approx_count_distinct"}).collect()
    assert sorted((r[0].day, r[1]) for r in touched) == [(2, 3), (3, 1), (6, 2)]


def test_a_second_run_replaces_the_saved_zone_table(spark, sf_tiny, tmp_path):
    table = str(tmp_path / "zones")
    first = sorted(map(str, ingest.write_zone_stats(spark, sf_tiny, table).collect()))
    assert sorted(map(str, ingest.write_zone_stats(spark, sf_tiny, table).collect())) == first
