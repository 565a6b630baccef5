"""Readings compared with the registry of sensors."""

import collections
import datetime as dt
import re

import pyarrow.parquet as pq

from roadpulse.operators import quality
from roadpulse.plans import readings

LABELS = ("roadId", "zone", "roadType")


def event_date(text):
    """Date of a usable event time, else None."""
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?", text):
        return None
    try:
        return dt.datetime.fromisoformat(text[:19]).date()
    except ValueError:
        return None


def expected_drift(read, installed):
    """The same figures, reading by reading."""
    entries = collections.defaultdict(list)
    for e in installed:
        entries[e["sensorId"]].append(e)
    out = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in read:
        day = event_date(r["eventTime"])
        if r["sensorId"] is None or day is None:
            continue
        held = [e for e in entries[r["sensorId"]] if e["installed_on"] <= day]
        entry = max(held, key=lambda e: (e["installed_on"], e["install_id"]), default=None)
        row = out[r["sensorId"], entry and entry["install_id"]]
        row[0] += 1
        if entry:
            other = [None not in (r[c], entry[c]) and quality.fold_label(r[c]) != quality.fold_label(entry[c]) for c in LABELS]
            for i, differs in enumerate([*other, any(other)]):
                row[1 + i] += differs
    return {k: (v[0], *(v[1:] if k[1] is not None else [None] * 4)) for k, v in out.items()}


def found_drift(df):
    rows = df.collect()
    for r in rows:
        assert r["share"] == (None if r["install_id"] is None else r["drifted"] / r["readings"])
    found = {(r["sensorId"], r["install_id"]): (r["readings"], r["other_road"], r["other_zone"], r["other_type"], r["drifted"]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_drift_equals_reading_by_reading_comparison(spark, sf_small):
    tables = [pq.read_table(f"{sf_small}/{name}.parquet").to_pylist() for name in ("sensor_readings", "sensor_installs")]
    assert found_drift(readings.sensor_label_drift(spark, sf_small)) == expected_drift(*tables)


def test_moves_corrections_and_missing_labels(spark):
    # Made-up sensors: S-1 moves on the 10th, with a wrong entry corrected the same day; S-2 is not registered.
    installs = spark.createDataFrame(
        [
            (1, "S-1", "R-1", "Vieux-Port", "Rue", dt.date(2026, 3, 5)),
            (2, "S-1", "R-9", "Vieux-Port", "Rue", dt.date(2026, 3, 10)),
            (3, "S-1", "R-2", None, "Avenue", dt.date(2026, 3, 10)),
        ],
        "install_id long, sensorId string, roadId string, zone string, roadType string, installed_on date",
    )
    rows = [
        ("S-1", "R-1", "Vieux-Port", "Rue", "2026-03-04T23:59:59"),
        ("S-1", "R-1", " VIEUX-PORT ", "rue", "2026-03-05T00:00:00"),
        ("S-1", "R-2", "Cité-Nord", None, "2026-03-09T23:59:59.999"),
        ("S-1", "R-2", "Cité-Nord", "Avenue", "2026-03-10T00:00:00"),
        ("S-1", "R-1", None, "Rue", "2026-03-20T12:00:00"),
        ("S-1", "R-1", None, "Rue", "2026-03-20T12:00:00"),
        ("S-1", "R-1", None, "Rue", "1772000000000"),
        ("S-2", "R-1", "Vieux-Port", "Rue", "2026-03-20T12:00:00"),
        (None, "R-1", "Vieux-Port", "Rue", "2026-03-20T12:00:00"),
    ]
    read = spark.createDataFrame(rows, "sensorId string, roadId string, zone string, roadType string, eventTime string")
    assert found_drift(quality.sensor_label_drift(read, installs)) == {
        ("S-1", None): (1, None, None, None, None),
        ("S-1", 1): (2, 1, 1, 0, 1),
        ("S-1", 3): (3, 2, 0, 2, 2),
        ("S-2", None): (1, None, None, None, None),
    }
    assert quality.sensor_label_drift(read.limit(0), installs.limit(0)).count() == 0
