"""Approximate and learned results checked against exact counts and held-out data."""

import collections
import math
import unicodedata

import pyarrow.parquet as pq

from roadpulse.plans import readings
from roadpulse.schema import ROAD_TYPES, ZONES


def rows(folder, name="sensor_readings"):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def test_approx_distinct_sensors_within_five_percent(spark, sf_small):
    exact = collections.defaultdict(set)
    for r in rows(sf_small):
        exact[r["zone"]]
        if r["sensorId"] is not None:
            exact[r["zone"]].add(r["sensorId"])
    got = {r["zone"]: r["sensors"] for r in readings.approx_distinct_sensors(spark, sf_small).collect()}
    assert set(got) == set(exact)
    for zone, sensors in exact.items():
        assert abs(got[zone] - len(sensors)) <= 0.05 * len(sensors), zone


def test_approx_speed_quantiles_rank_error(spark, sf_small):
    values = collections.defaultdict(list)
    for r in rows(sf_small):
        v = r["averageSpeed"]
        if v is not None and not math.isnan(v):
            values[r["roadId"]].append(v)
    got = {r["roadId"]: (r["p50"], r["p90"], r["p99"]) for r in readings.approx_speed_quantiles(spark, sf_small).collect()}
    assert set(got) == set(values)
    for road, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, est in zip((0.5, 0.9, 0.99), got[road]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (road, q)


def test_hot_sensors_bounds(spark, sf_small):
    data = rows(sf_small)
    n = len(data)
    counts = collections.Counter(r["sensorId"] for r in data if r["sensorId"] is not None)
    got = {r["sensorId"]: r["readings"] for r in readings.approx_hot_sensors(spark, sf_small).collect()}
    ck = sorted(counts.values(), reverse=True)[9]
    for s, c in counts.items():
        if c > ck + 0.002 * n:
            assert s in got
        if c < ck - 0.002 * n:
            assert s not in got
    for s, est in got.items():
        assert abs(est - counts[s]) <= 0.001 * n
    assert "S-0000042" in got


def test_canonical_labels_match_python_fold(spark, sf_small):
    def fold(x):
        return unicodedata.normalize("NFKC", x).strip().casefold()

    domains = {"zone": {fold(z): z for z in ZONES}, "roadType": {fold(t): t for t in ROAD_TYPES}}
    expected = collections.Counter()
    for r in rows(sf_small):
        for field in ("zone", "roadType"):
            if r[field] is not None:
                expected[(field, r[field])] += 1
    got = {(r["field"], r["raw"]): (r["canonical"], r["readings"]) for r in readings.canonical_labels(spark, sf_small).collect()}
    assert set(got) == set(expected)
    for (field, raw), n in expected.items():
        assert got[(field, raw)] == (domains[field].get(fold(raw)), n)
    for z in ZONES:
        assert got.get(("zone", z), (z,))[0] == z


def test_classifier_beats_majority(spark, sf_small):
    row = readings.congestion_classifier(spark, sf_small).first()
    assert row["rows_test"] > 0 and row["auc"] > 0.7
    assert row["accuracy"] >= row["majority_accuracy"]


def test_forecast_one_row_per_road(spark, sf_small):
    got = readings.road_volume_forecast(spark, sf_small).collect()
    roads = {r["roadId"] for r in rows(sf_small) if r["roadId"] is not None}
    assert {r["roadId"] for r in got} <= roads
    assert len(got) == len({r["roadId"] for r in got})
    assert all(r["forecast_vehicles"] >= 0 for r in got)
    assert got[0]["holdout_rmse"] < got[0]["last_hour_rmse"]
