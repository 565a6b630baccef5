"""Plain-Python statements of the wire rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import json
import math
import re

TEXT = ["sensorId", "roadId", "roadType", "zone", "eventTime"]
FIELDS = ["sensorId", "roadId", "roadType", "zone", "vehicleCount", "averageSpeed", "occupancyRate", "eventTime"]
TIME_RE = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?\Z")


def decode_obj(obj: dict) -> tuple[dict, bool, bool, bool]:
    """Fields, wrong-type flag, NaN flag and missing flag of one parsed JSON object."""
    out, wrong, nan, missing = {}, False, False, False
    for f in FIELDS:
        v = obj.get(f)
        if f not in obj or v is None:
            out[f] = None
            missing = True
            continue
        if f in TEXT:
            ok = isinstance(v, str)
        elif f == "vehicleCount":
            ok = isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
        else:
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
        if not ok:
            out[f] = None
            wrong = True
            continue
        if f in ("averageSpeed", "occupancyRate"):
            v = float(v)
            if math.isnan(v):
                nan = True
                v = None
        out[f] = v
    return out, wrong, nan, missing


def decode_text(text: str | None):
    """(fields, object_ok, wrong, nan, missing) of one JSON-object text."""
    if text is None:
        return {f: None for f in FIELDS}, False, False, False, False
    try:
        obj = json.loads(text)
    except ValueError:
        return {f: None for f in FIELDS}, False, False, False, False
    if not isinstance(obj, dict):
        return {f: None for f in FIELDS}, False, False, False, False
    fields, wrong, nan, missing = decode_obj(obj)
    return fields, True, wrong, nan, missing


def parse_array(text: str):
    """List of objects of a JSON-array text, or None when it is not one array of objects."""
    try:
        arr = json.loads(text)
    except ValueError:
        return None
    if not isinstance(arr, list) or not all(isinstance(e, dict) for e in arr):
        return None
    return arr


def event_ts(text):
    import datetime as dt

    if text is None:
        return None
    m = TIME_RE.match(text)
    if not m:
        return None
    frac = (m.group(3) or "")[:6].ljust(6, "0")
    try:
        return dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)}.{frac}")
    except ValueError:
        return None
