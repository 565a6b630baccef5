"""Ingestion jobs checked against plain-Python statements of the same rules."""

import collections
import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from roadpulse.plans import ingest
from tests.wire_rules import FIELDS, decode_obj, decode_text, event_ts, parse_array


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_small(request, data_root):
    """The jobs are checked on the small scale factor and on the odd-rows copy."""
    import os

    folder = f"{data_root}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    return v


def test_decode_messages_matches_python(spark, sf_small):
    got = {(r["partition"], r["offset"]): r.asDict() for r in ingest.decode_messages(spark, sf_small).collect()}
    rows = table(sf_small, "topic_messages")
    assert len(got) == len(rows)
    for rec in rows:
        text = rec["value"].decode("utf-8") if rec["value"] is not None else None
        fields, ok, wrong, _, _ = decode_text(text)
        g = got[(rec["partition"], rec["offset"])]
        assert g["sensor_key"] == (rec["key"].decode("utf-8") if rec["key"] is not None else None)
        for f in FIELDS:
            assert norm(g[f]) == norm(fields[f]), (f, text, g)
        assert g["corrupt"] == (text is not None and (not ok or wrong)), text


def test_quarantine_reasons(spark, sf_small):
    got = {(r["partition"], r["offset"]): (r["valid"], r["reason"]) for r in ingest.quarantine_bad_messages(spark, sf_small).collect()}
    rows = table(sf_small, "topic_messages")
    assert len(got) == len(rows)
    for rec in rows:
        text = rec["value"].decode("utf-8") if rec["value"] is not None else None
        fields, ok, wrong, nan, missing = decode_text(text)
        if text is None:
            reason = "null_value"
        elif not ok:
            reason = "not_json"
        elif wrong or nan:
            reason = "bad_type"
        elif missing:
            reason = "missing_field"
        elif event_ts(fields["eventTime"]) is None:
            reason = "bad_time"
        elif fields["vehicleCount"] < 0 or fields["averageSpeed"] < 0 or not 0 <= fields["occupancyRate"] <= 100:
            reason = "out_of_range"
        else:
            reason = None
        assert got[(rec["partition"], rec["offset"])] == (reason is None, reason), text


def _numbering(rows):
    by_part = collections.defaultdict(list)
    for r in rows:
        by_part[r["partition"]].append(r)
    out = {}
    for p, recs in by_part.items():
        recs.sort(key=lambda r: r["offset"])
        n = len(recs)
        for i, r in enumerate(recs):
            b = i // 10
            out[(p, r["offset"])] = (b, (b + 1) * 10 <= n, r["timestamp"])
    return out


def test_count_batches_and_names(spark, sf_small):
    rows = table(sf_small, "topic_messages")
    expected = _numbering(rows)
    got = ingest.count_batches(spark, sf_small).collect()
    assert len(got) == len(expected)
    for r in got:
        b, full, _ = expected[(r["partition"], r["offset"])]
        assert (r["batch_id"], r["is_full"]) == (b, full)
    last = {}
    for (p, _), (b, _, ts) in expected.items():
        last[(p, b)] = max(last.get((p, b), ts), ts)
    names = {(r["partition"], r["batch_id"]): r["file_name"] for r in ingest.batch_file_names(spark, sf_small).collect()}
    assert len(names) == len(last) == len(set(names.values()))
    for (p, b), ts in last.items():
        local = ts.astimezone(dt.timezone(dt.timedelta(hours=1)))
        assert names[(p, b)] == f"traffic_{local:%Y%m%d_%H%M%S}_{p}-{b}.json"


def test_scan_raw_zone(spark, sf_small):
    got = collections.Counter()
    for r in ingest.scan_raw_zone(spark, sf_small).collect():
        got[(r["path"], r["position"], *(norm(r[f]) for f in FIELDS), r["corrupt"])] += 1
    expected = collections.Counter()
    for f in table(sf_small, "raw_batches"):
        if f["path"].endswith(".tmp"):
            continue
        arr = parse_array(f["content"])
        if arr is None:
            if f["content"].strip():
                expected[(f["path"], None, *[None] * len(FIELDS), True)] += 1
            continue
        for i, e in enumerate(arr):
            fields, wrong, _, _ = decode_obj(e)
            expected[(f["path"], i, *(norm(fields[name]) for name in FIELDS), wrong)] += 1
    assert got == expected


def test_bad_raw_files(spark, sf_small):
    got = {r["path"]: r["reason"] for r in ingest.bad_raw_files(spark, sf_small).collect()}
    expected = {}
    for f in table(sf_small, "raw_batches"):
        path, content = f["path"], f["content"]
        arr = parse_array(content)
        if path.endswith(".tmp"):
            reason = "unfinished"
        elif not path.endswith(".json"):
            reason = "wrong_suffix"
        elif content.strip() == "" or arr == []:
            reason = "empty"
        elif arr is None:
            reason = "not_array"
        elif any(decode_obj(e)[1] for e in arr):
            reason = "bad_field"
        elif "\n" in content.strip():
            reason = "multi_line"
        elif len(arr) < 10:
            reason = "short"
        else:
            continue
        expected[path] = reason
    assert got == expected


def test_duplicate_raw_files(spark, sf_small):
    groups = collections.defaultdict(list)
    for f in table(sf_small, "raw_batches"):
        if f["content"] in ("", "[]"):
            continue
        groups[f["content"]].append((f["modified_at"], f["path"]))
    expected = {}
    for files in groups.values():
        if len(files) > 1:
            files.sort()
            for _, p in files[1:]:
                expected[p] = files[0][1]
    got = {r["path"]: r["original_path"] for r in ingest.duplicate_raw_files(spark, sf_small).collect()}
    assert got == expected


def _raw_zone_totals(folder):
    tot = {}
    for f in table(folder, "raw_batches"):
        if not f["path"].endswith(".json"):
            continue
        arr = parse_array(f["content"])
        for e in arr or []:
            fields = decode_obj(e)[0]
            z = fields["zone"]
            v, o = tot.get(z, (None, []))
            if fields["vehicleCount"] is not None:
                v = (v or 0) + fields["vehicleCount"]
            if fields["occupancyRate"] is not None:
                o = o + [fields["occupancyRate"]]
            tot[z] = (v, o)
    return {z: (v, round(sum(o) / len(o), 6) if o else None) for z, (v, o) in tot.items()}


def _zone_rows(df):
    return {r["zone"]: (r["total_vehicles"], None if r["avg_occupancy"] is None else round(r["avg_occupancy"], 6)) for r in df.collect()}


def test_batch_kpis_and_incremental_agree_with_python(spark, sf_small):
    expected = _raw_zone_totals(sf_small)
    assert _zone_rows(ingest.batch_traffic_kpis(spark, sf_small)) == expected
    assert _zone_rows(ingest.incremental_zone_stats(spark, sf_small)) == expected


def test_validate_and_checked_run(spark, sf_small):
    expected = _raw_zone_totals(sf_small)
    saved = {r["zone"]: r["total_vehicles"] for r in table(sf_small, "saved_zone_stats")}
    got = {r["zone"]: (r["raw_vehicles"], r["saved_vehicles"], r["ok"]) for r in ingest.validate_saved_zone_stats(spark, sf_small).collect()}
    zones = set(expected) | set(saved)
    assert set(got) == zones
    for z in zones:
        raw = expected.get(z, (None,))[0]
        assert got[z] == (raw, saved.get(z), z in expected and z in saved and raw == saved[z])
    run = ingest.kpi_run_with_checks(spark, sf_small).collect()
    assert len(run) == 1 and run[0]["ok"] and run[0]["zones_mismatched"] == 0
    assert run[0]["zones_checked"] == len(expected)


def test_lake_writes_round_trip(spark, sf_small):
    readings = table(sf_small, "sensor_readings")
    per_day = collections.Counter(event_ts(r["eventTime"]).date() if event_ts(r["eventTime"]) else None for r in readings)
    got = {r["dt"]: r["readings"] for r in ingest.write_raw_partitioned(spark, sf_small).collect()}
    assert got == dict(per_day)
    compacted = ingest.compact_raw_zone_by_date(spark, sf_small)
    scanned = ingest.raw_zone_readings(spark, sf_small)
    want = {(r["path"], r["position"], *(r[f] for f in FIELDS), event_ts(r["eventTime"])) for r in scanned.collect()}
    rows = compacted.collect()
    assert {(r["path"], r["position"], *(r[f] for f in FIELDS), r["ts"]) for r in rows} == want and len(rows) == len(want)
    assert all(r["dt"] == (r["ts"].date() if r["ts"] else None) for r in rows)


def test_write_raw_batches_round_trip(spark, sf_small):
    readings = sorted(table(sf_small, "sensor_readings"), key=lambda r: r["seq"])
    batches = sorted(ingest.write_raw_batches(spark, sf_small).collect(), key=lambda r: r["batch_id"])
    assert sum(b["readings"] for b in batches) == len(readings)
    assert [b["is_full"] for b in batches] == [b["readings"] == 10 for b in batches]
    flat = [e for b in batches for e in json.loads(b["content"])]
    for e, r in zip(flat, readings):
        for f in FIELDS:
            want = r[f]
            if isinstance(want, float) and want != want:
                want = None
            assert e[f] == want


def test_encode_decodes_back(spark, sf_small):
    from tests.wire_rules import decode_text

    readings = {r["seq"]: r for r in table(sf_small, "sensor_readings")}
    for rec in ingest.encode_messages(spark, sf_small).collect():
        r = readings[rec["seq"]]
        fields, ok, wrong, _, _ = decode_text(bytes(rec["value"]).decode("utf-8"))
        assert ok and not wrong
        for f in FIELDS:
            want = r[f]
            if isinstance(want, float) and want != want:
                want = None
            assert fields[f] == want
        assert (bytes(rec["key"]).decode("utf-8") if rec["key"] is not None else None) == r["sensorId"]


@pytest.mark.parametrize("job", ["upsert_gauge_table"])
def test_upsert_equals_latest(spark, sf_small, job):
    from roadpulse.plans import readings as R

    got = sorted(tuple(map(str, r)) for r in getattr(ingest, job)(spark, sf_small).collect())
    want = sorted(tuple(map(str, r)) for r in R.latest_gauges(spark, sf_small).collect())
    assert got == want


def test_stale_saved_table_fails_the_check(spark, sf_small):
    from roadpulse.operators import kpis

    report = ingest.validate_saved_zone_stats(spark, sf_small)
    with pytest.raises(RuntimeError, match="does not match"):
        kpis.require_valid(report)
