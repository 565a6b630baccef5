"""Shared pieces of the DuckDB statements of expected results used to test the jobs."""

# Event time as a local timestamp: 'yyyy-MM-dd', 'T' or a space, 'HH:mm:ss',
# optional fraction of 1-9 digits cut to microseconds; anything else is null.
EVENT_TS = (
    "CASE WHEN regexp_matches(eventTime, '^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?$') "
    "THEN try_cast(substr(eventTime, 1, 10) || ' ' || substr(eventTime, 12, 8) || '.' || "
    "rpad(substr(regexp_extract(eventTime, '\\.(\\d+)$', 1), 1, 6), 6, '0') AS TIMESTAMP) END"
)

# Congested: speed < 30 and occupancy > 50, both strict; null or NaN fails.
CONGESTED = (
    "coalesce(averageSpeed < 30 AND occupancyRate > 50 AND isfinite(averageSpeed) "
    "AND isfinite(occupancyRate), false)"
)


def real(col: str) -> str:
    """The column with NaN turned into null."""
    return f"CASE WHEN isfinite({col}) THEN {col} END"
