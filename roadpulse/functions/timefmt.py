"""Event-time text to timestamps and back.

Sensors send ``eventTime`` as local wall time without a zone:
``yyyy-MM-dd``, ``T`` or one space, ``HH:mm:ss`` and an optional fraction of
1 to 9 digits. Anything else (a zone suffix, epoch digits, empty text, an
impossible date) is not a usable event time and parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """``timestamp_ntz`` of an event-time text, fraction cut (not rounded) to microseconds.

    One pattern test validates the layout; the parts are then taken by
    position (date 1-10, time 12-19, fraction from 21) and cast, which
    rejects impossible dates such as 0000-00-00.
    """
    t = _col(text)
    frac = F.rpad(F.substring(t, 21, 6), 6, "0")
    normalised = F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 8), F.lit("."), frac)
    return F.when(t.rlike(EVENT_TIME_PATTERN), normalised.try_cast("timestamp_ntz"))


def format_event_time(ts: Column | str) -> Column:
    """Canonical text of a timestamp: ``yyyy-MM-ddTHH:mm:ss`` plus the fraction without trailing zeros.

    Assembled from the wall-clock fields, so no session time zone is involved.
    """
    t = _col(ts)
    clock = F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d", F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t)
    )
    micros = F.lpad(F.pmod(ntz_micros(t), F.lit(1_000_000)).cast("string"), 6, "0")
    fraction = F.regexp_replace(F.concat(F.lit("."), micros), r"\.?0+$", "")
    return F.concat(clock, fraction)


def compact_stamp(ts: Column | str) -> Column:
    """``yyyyMMdd_HHmmss`` text of a wall-clock timestamp, from its fields (no time zone involved)."""
    t = _col(ts)
    return F.format_string(
        "%04d%02d%02d_%02d%02d%02d", F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t)
    )


EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def instant_to_local(ts: Column | str, offset_hours: int = 1) -> Column:
    """Wall time at a fixed UTC offset of an instant, as ``timestamp_ntz``.

    Works on epoch microseconds, so the result does not depend on the session time zone.
    """
    micros = F.unix_micros(_col(ts)) + F.lit(offset_hours * 3_600_000_000)
    return F.timestamp_add("MICROSECOND", micros, F.expr(EPOCH_NTZ))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two wall-clock timestamps in seconds, as a double with microsecond precision."""
    return (ntz_micros(later) - ntz_micros(earlier)).cast("double") / 1_000_000.0


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock ``timestamp_ntz``.

    Built from the date and clock fields, which are pure wall time;
    ``timestamp_diff`` would route a wall time that does not exist in the
    session zone (a daylight-saving gap) through that zone and shift it.
    """
    t = _col(ts)
    return (
        F.unix_date(F.to_date(t)).cast("long") * F.lit(86_400_000_000)
        + F.hour(t).cast("long") * F.lit(3_600_000_000)
        + F.minute(t).cast("long") * F.lit(60_000_000)
        + (F.extract(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long")
    )


def ntz_from_micros(micros: Column) -> Column:
    """``timestamp_ntz`` at a number of microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(EPOCH_NTZ))


def floor_ntz(ts: Column | str, seconds: int) -> Column:
    """Wall time cut down to a whole multiple of ``seconds`` (an hour, a day...).

    ``date_trunc`` would pass a ``timestamp_ntz`` through the session time zone;
    this stays in wall time.
    """
    unit = seconds * 1_000_000
    return ntz_from_micros(F.floor(ntz_micros(ts) / F.lit(unit)) * F.lit(unit))


def floor_instant_seconds(ts: Column | str) -> Column:
    """An instant (``timestamp``) cut down to the whole second."""
    return F.timestamp_seconds(F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000)))


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a ``datetime`` or ISO text (no time zone involved)."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value).replace("T", " ")
    return F.lit(text).cast("timestamp_ntz")
