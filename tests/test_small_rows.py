"""Operators on small readings built here, including odd rows (NaN, nulls, bad times, ties)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from roadpulse.functions.timefmt import format_event_time, parse_event_time
from roadpulse.operators import gauges, kpis, quality, sequences, sketches, timeseries
from roadpulse.schema import READINGS_SCHEMA

T0 = dt.datetime(2026, 1, 1, 8, 0, 0)
NAN = float("nan")

# Invented readings: rows 3 and 4 sit on the congestion bounds, row 5 just inside;
# row 2 shares row 1's labels from another sensor; row 6 is row 1's key with
# another road type; row 11 overwrites row 3; rows 4 and 8 tie on vehicles.
HAND = [
    (1, "S-001", "R-101", "Avenue", "Centre-Ville", 100, 10.0, 90.0, "2026-01-01T08:00:00"),
    (2, "S-002", "R-101", "Avenue", "Centre-Ville", 20, 80.0, 10.0, "2026-01-01T08:00:02.5"),
    (3, "S-003", "R-102", "Autoroute", "Banlieue-Nord", 81, 30.0, 70.0, "2026-01-01T08:00:04.123"),
    (4, "S-004", "R-103", "Rue", "Zone-Industrielle", 80, 29.0, 50.0, "2026-01-01T08:00:06.123456"),
    (5, "S-005", "R-104", "Rue", "Centre-Ville", 119, 29.0, 51.0, "2026-01-01T08:00:08.1234567"),
    (6, "S-001", "R-101", "Rue", "Centre-Ville", 90, 5.0, 99.0, "2026-01-01T08:00:10.123456789"),
    (7, "S-002", "R-102", "Avenue", "Zone-Industrielle", 0, 119.0, 0.0, "2026-01-01T08:00:12"),
    (8, "S-003", "R-103", "Autoroute", "Banlieue-Nord", 80, 50.0, 49.0, "2026-01-01T08:00:14"),
    (9, "S-004", "R-104", "Avenue", "Banlieue-Nord", 90, 20.0, 85.0, "2026-01-01T08:00:16"),
    (10, "S-005", "R-102", "Autoroute", "Centre-Ville", 30, 100.0, 20.0, "2026-01-01T08:00:18"),
    (11, "S-003", "R-102", "Autoroute", "Banlieue-Nord", 10, 110.0, 5.0, "2026-01-01T08:00:20"),
    (12, "S-001", "R-104", "Rue", "Zone-Industrielle", 81, 39.0, 70.0, "2026-01-01T08:00:22"),
]
# Made-up faulty rows: NaN measures, nulls, times a reader cannot use, a redelivery.
ODD = [
    (13, "S-009", "R-101", "Avenue", "Centre-Ville", 95, NAN, 90.0, "2026-01-01T08:00:30"),
    (14, "S-009", "R-101", "Avenue", "Centre-Ville", 95, 10.0, NAN, "2026-01-01T08:00:31"),
    (15, None, None, None, None, None, None, None, None),
    (16, "S-009", "R-101", "Avenue", " centre-ville ", -1, -1.0, 120.0, "2026-01-01T08:00:32Z"),
    (17, "S-001", "R-101", "Avenue", "Centre-Ville", 100, 10.0, 90.0, "2026-01-01T08:00:00"),
]


def frame(spark, rows):
    full = [r + (T0 + dt.timedelta(seconds=r[0]),) for r in rows]
    return spark.createDataFrame(full, READINGS_SCHEMA)


@pytest.fixture(scope="module")
def hand(spark):
    return frame(spark, HAND)


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, HAND + ODD)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_road_and_zone_stats(hand):
    roads = {r["roadId"]: (round(r["avg_speed"], 4), r["event_count"]) for r in kpis.road_speed_stats(hand).collect()}
    assert roads == {"R-101": (31.6667, 3), "R-102": (89.75, 4), "R-103": (39.5, 2), "R-104": (29.3333, 3)}
    zones = {r["zone"]: (r["total_vehicles"], r["avg_occupancy"]) for r in kpis.zone_stats(hand).collect()}
    assert zones == {"Banlieue-Nord": (261, 52.25), "Centre-Ville": (359, 54.0), "Zone-Industrielle": (161, 40.0)}


def test_congestion_bounds_are_strict_and_nan_fails(odd):
    # Row 16 (-1 km/h, 120 %) passes: the congestion test does not judge the domain.
    assert sorted(r["seq"] for r in kpis.filter_congested(odd).collect()) == [1, 5, 6, 9, 16, 17]


def test_regime_and_audit(odd):
    regimes = as_dict(kpis.traffic_regime(odd), "seq", "regime")
    assert regimes[3] == "heavy" and regimes[4] == "free" and regimes[15] is None and regimes[16] == "free"
    audit = as_dict(kpis.audit_readings(odd), "rule", "violations")
    assert audit["missing_field"] == 1
    # These invented rows use zone names outside the sensor zone list.
    assert audit["unknown_zone"] == 16
    assert audit["count_out_of_range"] == 1
    assert audit["bad_measure"] == 3
    # Rows 4 and 5 contradict their regime in the hand rows; 16 has -1 vehicles (free) with -1 km/h.
    assert audit["regime_mismatch"] == 3


def test_event_time_parse_and_format(spark):
    texts = [
        ("2026-01-01T08:00:00", "2026-01-01T08:00:00"),
        ("2026-01-01 08:00:00.5", "2026-01-01T08:00:00.5"),
        ("2026-01-01T08:00:00.123456789", "2026-01-01T08:00:00.123456"),
        ("2026-01-01T08:00:00.100000", "2026-01-01T08:00:00.1"),
        ("2026-01-01T08:00:00Z", None),
        ("2026-01-01T08:00:00+01:00", None),
        ("0000-00-00T00:00:00", None),
        ("2026-02-30T00:00:00", None),
        ("1767250800000", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(format_event_time(parse_event_time("t"))).collect()]
    assert got == [c for _, c in texts]
    # Reading the canonical text gives the same timestamp again.
    again = df.select(parse_event_time("t").alias("a"), parse_event_time(format_event_time(parse_event_time("t"))).alias("b"))
    assert all(r["a"] == r["b"] for r in again.collect())


def test_latest_and_registered_gauges(hand):
    latest = gauges.latest_gauges(hand).collect()
    assert len(latest) == 10
    registered = gauges.registered_gauges(hand).collect()
    assert len(registered) == 9
    by_labels = {(r["roadId"], r["zone"], r["roadType"]): r for r in registered}
    # Key S-001/R-101/Centre-Ville claimed "Avenue" first and publishes its later Rue reading there.
    owner = by_labels[("R-101", "Centre-Ville", "Avenue")]
    assert owner["sensorId"] == "S-001" and owner["vehicleCount"] == 90


def test_vehicle_totals_on_both_gauge_views(hand):
    def zone_sum(rows):
        out = {}
        for r in rows:
            out[r["zone"]] = out.get(r["zone"], 0) + r["vehicleCount"]
        return out

    assert zone_sum(gauges.latest_gauges(hand).collect()) == {"Banlieue-Nord": 180, "Centre-Ville": 259, "Zone-Industrielle": 161}
    assert zone_sum(gauges.registered_gauges(hand).collect()) == {"Banlieue-Nord": 180, "Centre-Ville": 239, "Zone-Industrielle": 161}


def test_resample_counts_and_matches_snapshots(hand):
    start, end = T0, T0 + dt.timedelta(seconds=22)
    grid = gauges.resample_gauges(hand, start, end, 2)
    assert grid.count() == 61
    at = T0 + dt.timedelta(seconds=16)
    snap = {(r["roadId"], r["zone"], r["roadType"]): r["vehicleCount"] for r in gauges.snapshot_at(hand, at).collect()}
    tick = {(r["roadId"], r["zone"], r["roadType"]): r["vehicleCount"] for r in grid.filter(F.col("tick") == F.lit(at).cast("timestamp_ntz")).collect()}
    assert snap == tick


def test_congestion_episodes_runs(spark):
    rows = []
    pattern = [True, True, False, True, False, False, True, True, True]
    for i, congested in enumerate(pattern):
        speed, occ = (10.0, 90.0) if congested else (80.0, 10.0)
        rows.append((i, "S-1", "R-1", "Rue", "Vieux-Port", 10, speed, occ, f"2026-01-0{1 + i // 4}T0{i % 4}:00:00"))
    df = frame(spark, rows)
    eps = sorted((r["start_seq"], r["readings"]) for r in sequences.congestion_episodes(df, bucket_seconds=3600).collect())
    assert eps == [(0, 2), (3, 1), (6, 3)]


def test_silence_gaps_across_buckets(spark):
    times = ["2026-01-01T00:00:00", "2026-01-01T00:30:00", "2026-01-01T02:00:00", "2026-01-01T02:00:00", "2026-01-02T06:00:00"]
    rows = [(i, "S-1", "R-1", "Rue", "Vieux-Port", 1, 50.0, 10.0, t) for i, t in enumerate(times)]
    gaps = sequences.sensor_silence_gaps(frame(spark, rows), gap_seconds=3600).collect()
    assert sorted(r["gap_seconds"] for r in gaps) == [5400.0, 28 * 3600.0]


def test_top_congested_roads_ties_by_road(hand):
    top = kpis.top_congested_roads(hand, k=2).collect()
    assert [(r["rank"], r["roadId"]) for r in top] == [(1, "R-101"), (2, "R-104")]


def test_dedup_is_idempotent_and_keeps_first(odd):
    once = quality.dedup_redelivered_readings(odd)
    seqs = sorted(r["seq"] for r in once.collect())
    assert 17 not in seqs and 1 in seqs and len(seqs) == 16
    twice = quality.dedup_redelivered_readings(once)
    assert sorted(r["seq"] for r in twice.collect()) == seqs


def test_canonical_labels_fold(odd):
    got = {(r["field"], r["raw"]): r["canonical"] for r in quality.canonical_labels(odd).collect()}
    assert got[("zone", " centre-ville ")] is None  # Centre-Ville is not in the sensor zone list
    assert got[("roadType", "Avenue")] == "Avenue"


def test_hot_sensors_and_sketches(odd):
    hot = sketches.hot_sensors(odd, k=1).collect()
    assert [(r["sensorId"], r["readings"]) for r in hot] == [("S-001", 4)]
    q = {r["roadId"]: r["p50"] for r in sketches.approx_speed_quantiles(odd).collect()}
    assert all(not math.isnan(v) for v in q.values())


def test_scheduled_slots(spark):
    times = ["2026-01-01T02:10:00", "2026-01-01T04:00:00", "2026-01-01T05:00:00", "2026-01-01T23:30:00", "2026-01-01T00:00:00"]
    rows = [(i, "S-1", "R-1", "Rue", "Vieux-Port", 1, 50.0, 10.0, t) for i, t in enumerate(times)]
    df = timeseries.timed(frame(spark, rows)).select(timeseries.schedule_slot("ts").alias("slot"))
    assert [r["slot"].strftime("%d %H:%M") for r in df.collect()] == ["01 05:00", "01 05:00", "01 06:00", "02 00:00", "01 05:00"]


def test_band_steps_are_inclusive(spark):
    from roadpulse.operators import dashboard

    values = [0.0, 29.9, 30.0, 49.9, 50.0, 69.9, 70.0, 79.9, 80.0, 84.9, 85.0, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    cols = [dashboard.band(F.col("v"), dashboard.BANDS[m]).alias(m) for m in dashboard.BANDS]
    got = [tuple(r) for r in df.select(*cols).collect()]
    vehicles = ["green"] * 4 + ["yellow"] * 4 + ["red"] * 3 + [None]
    speed = ["red", "red", "yellow", "yellow"] + ["green"] * 7 + [None]
    occupancy = ["green"] * 4 + ["yellow"] * 2 + ["orange"] * 4 + ["red", None]
    assert got == list(zip(vehicles, speed, occupancy))
    status = spark.createDataFrame([(n,) for n in (0, 1, 2, 3, 7)], "n bigint").select(
        dashboard.band(F.col("n"), dashboard.STATUS_NAMES), dashboard.band(F.col("n"), dashboard.CONGESTED_COUNT_BANDS)
    )
    assert [tuple(r) for r in status.collect()] == [
        ("Fluide", "green"), ("Modéré", "orange"), ("Modéré", "orange"), ("Critique", "red"), ("Critique", "red"),
    ]
