"""Jobs over landed readings (``sensor_readings``): batch KPIs, time profiles, quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.timefmt import format_event_time, parse_event_time
from roadpulse.operators import daily_totals, gauges, kpis, quality, sequences, sketches, timeseries
from roadpulse.plans.sql_snippets import CONGESTED, EVENT_TS, real
from roadpulse.session import work_dir
from roadpulse.sources.tables import read_table

READINGS = "sensor_readings"


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, READINGS)


def zone_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle total and mean occupancy per zone over all history."""
    return kpis.zone_stats(_readings(spark, folder))


ZONE_STATS_SQL = f"""
SELECT zone, CAST(sum(vehicleCount) AS BIGINT) AS total_vehicles, avg({real('occupancyRate')}) AS avg_occupancy
FROM sensor_readings GROUP BY zone
"""


def road_speed_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean speed and reading count per road over all history."""
    return kpis.road_speed_stats(_readings(spark, folder))


ROAD_SPEED_STATS_SQL = f"""
SELECT roadId, avg({real('averageSpeed')}) AS avg_speed, count(roadId) AS event_count
FROM sensor_readings GROUP BY roadId
"""


def filter_congested(spark: SparkSession, folder: str) -> DataFrame:
    """Readings showing congestion: speed under 30 and occupancy over 50."""
    return kpis.filter_congested(_readings(spark, folder))


FILTER_CONGESTED_SQL = f"SELECT * FROM sensor_readings WHERE {CONGESTED}"


def congestion_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Time, road, zone, speed and occupancy of each congested reading."""
    return kpis.congestion_listing(_readings(spark, folder))


CONGESTION_LISTING_SQL = (
    f"SELECT eventTime, roadId, zone, averageSpeed, occupancyRate FROM sensor_readings WHERE {CONGESTED}"
)


def traffic_regime(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading labelled heavy or free by its vehicle count."""
    return kpis.traffic_regime(_readings(spark, folder))


TRAFFIC_REGIME_SQL = """
SELECT seq, vehicleCount,
       CASE WHEN vehicleCount > 80 THEN 'heavy' WHEN vehicleCount IS NOT NULL THEN 'free' END AS regime
FROM sensor_readings
"""


def congestion_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of congested readings per zone."""
    return kpis.congestion_rate(_readings(spark, folder))


CONGESTION_RATE_SQL = f"""
SELECT zone, CAST(count_if({CONGESTED}) AS BIGINT) AS congested, count(*) AS total,
       CAST(count_if({CONGESTED}) AS DOUBLE) / count(*) AS rate
FROM sensor_readings GROUP BY zone
"""


def top_congested_roads(spark: SparkSession, folder: str) -> DataFrame:
    """The five roads with the most congested readings."""
    return kpis.top_congested_roads(_readings(spark, folder), k=5)


TOP_CONGESTED_ROADS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY congested DESC, roadId) AS INTEGER) AS rank, roadId, congested
FROM (SELECT roadId, count(*) AS congested FROM sensor_readings
      WHERE roadId IS NOT NULL AND {CONGESTED} GROUP BY roadId)
ORDER BY congested DESC, roadId LIMIT 5
"""


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of the readings: counts, congestion and event-time span."""
    return kpis.run_report(_readings(spark, folder))


RUN_REPORT_SQL = f"""
SELECT count(*) AS readings, count(DISTINCT roadId) AS roads, count(DISTINCT zone) AS zones,
       CAST(count_if({CONGESTED}) AS BIGINT) AS congested,
       CAST(count_if({CONGESTED}) AS DOUBLE) / count(*) AS congestion_rate,
       min({EVENT_TS}) AS first_ts, max({EVENT_TS}) AS last_ts
FROM sensor_readings
"""


def audit_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of each domain rule of a reading."""
    return kpis.audit_readings(_readings(spark, folder))


AUDIT_READINGS_SQL = f"""
WITH r AS (SELECT *, vehicleCount IS NOT NULL AND averageSpeed IS NOT NULL AND occupancyRate IS NOT NULL
                  AND isfinite(averageSpeed) AND isfinite(occupancyRate) AS numbers_real
           FROM sensor_readings),
c AS (SELECT
  count_if(sensorId IS NULL OR roadId IS NULL OR roadType IS NULL OR zone IS NULL OR vehicleCount IS NULL
           OR averageSpeed IS NULL OR occupancyRate IS NULL OR eventTime IS NULL) AS missing_field,
  count_if(zone IS NOT NULL AND zone NOT IN ('Quartier-Gare', 'Plateau-Est', 'Cité-Nord', 'Parc-Logistique',
                                             'Vieux-Port', 'Colline-Ouest')) AS unknown_zone,
  count_if(roadType IS NOT NULL AND roadType NOT IN ('Autoroute', 'Boulevard', 'Avenue', 'Rue')) AS unknown_road_type,
  count_if(vehicleCount IS NOT NULL AND (vehicleCount < 0 OR vehicleCount > 119)) AS count_out_of_range,
  count_if(NOT isfinite(averageSpeed) OR NOT isfinite(occupancyRate) OR averageSpeed < 0 OR occupancyRate < 0
           OR occupancyRate > 100) AS bad_measure,
  count_if(numbers_real AND CASE WHEN vehicleCount > 80
                                 THEN NOT (averageSpeed BETWEEN 5 AND 39 AND occupancyRate BETWEEN 70 AND 99)
                                 ELSE NOT (averageSpeed BETWEEN 50 AND 119 AND occupancyRate BETWEEN 0 AND 49)
                            END) AS regime_mismatch
FROM r)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM c
UNPIVOT (violations FOR rule IN (missing_field, unknown_zone, unknown_road_type, count_out_of_range, bad_measure,
                                 regime_mismatch))
"""


def preview_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Print the schema and return the first five landed readings by arrival."""
    readings = _readings(spark, folder)
    readings.printSchema()
    return kpis.preview(readings, n=5)


PREVIEW_READINGS_SQL = "SELECT * FROM sensor_readings ORDER BY seq LIMIT 5"


def parse_event_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Event time parsed to a timestamp and written back in canonical form."""
    ts = parse_event_time("eventTime")
    return _readings(spark, folder).select("seq", ts.alias("ts")).withColumn("canonical", format_event_time("ts"))


PARSE_EVENT_TIME_JOB_SQL = f"""
SELECT seq, ts, strftime(ts, '%Y-%m-%dT%H:%M:%S') || regexp_replace('.' || strftime(ts, '%f'), '[.]?0+$', '')
       AS canonical
FROM (SELECT seq, {EVENT_TS} AS ts FROM sensor_readings)
"""


def daily_road_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Road speed table per event date."""
    return timeseries.daily_road_speed(_readings(spark, folder))


DAILY_ROAD_SPEED_SQL = f"""
SELECT CAST(ts AS DATE) AS dt, roadId, avg({real('averageSpeed')}) AS avg_speed, count(roadId) AS event_count
FROM (SELECT *, {EVENT_TS} AS ts FROM sensor_readings) WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def correct_daily_zone_totals(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Zone totals per day with late readings added and the figure first published kept.

    A first run makes up for all midnights but the last three; those have runs of
    their own, which rewrite only the days that late readings touch.
    """
    store, landed = store or work_dir(spark, "daily_totals"), _readings(spark, folder)
    newest = landed.agg(F.max(F.to_date("ingested_at"))).first()[0]
    for days_back in (3, 2, 1, 0) if newest else ():
        daily_totals.correct_daily_totals(spark, store, landed, newest + dt.timedelta(days=1 - days_back))
    return daily_totals.read_daily_totals(spark, store)


CORRECT_DAILY_ZONE_TOTALS_SQL = f"""
WITH r AS (
  SELECT *, {EVENT_TS} AS ts, CAST(ingested_at AS DATE) + 1 AS taken_on,
    max(CAST(ingested_at AS DATE) + 1) OVER () AS last_run
  FROM sensor_readings
)
SELECT CAST(ts AS DATE) AS dt, zone, count(*) AS readings, CAST(sum(vehicleCount) AS BIGINT) AS total_vehicles,
  avg({real('occupancyRate')}) AS avg_occupancy,
  CAST(sum(vehicleCount) FILTER (taken_on <= CAST(ts AS DATE) + 1 AND CAST(ts AS DATE) + 1 <= last_run) AS BIGINT) AS first_vehicles,
  max(taken_on) AS changed_on
FROM r WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def hourly_road_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles, readings and mean speed per road and event-time hour."""
    return timeseries.hourly_road_volume(_readings(spark, folder))


HOURLY_ROAD_VOLUME_SQL = f"""
SELECT roadId, date_trunc('hour', ts) AS hour, count(*) AS readings,
       CAST(sum(vehicleCount) AS BIGINT) AS vehicles, avg({real('averageSpeed')}) AS avg_speed
FROM (SELECT *, {EVENT_TS} AS ts FROM sensor_readings)
WHERE ts IS NOT NULL AND roadId IS NOT NULL GROUP BY 1, 2
"""


def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean vehicles and congested share per zone and hour of day."""
    return timeseries.hour_of_day_profile(_readings(spark, folder))


HOUR_OF_DAY_PROFILE_SQL = f"""
SELECT zone, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS readings, avg(vehicleCount) AS mean_vehicles,
       CAST(count_if({CONGESTED}) AS DOUBLE) / count(*) AS congested_share
FROM (SELECT *, {EVENT_TS} AS ts FROM sensor_readings) WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Landing delay after event time, in buckets."""
    return timeseries.arrival_lateness(_readings(spark, folder))


ARRIVAL_LATENESS_SQL = f"""
WITH r AS (SELECT {EVENT_TS} AS ts, ingested_at FROM sensor_readings),
l AS (SELECT CASE WHEN ts IS NULL THEN 'no_time'
                  WHEN lateness < 0 THEN 'ahead' WHEN lateness < 60 THEN 'under_1m'
                  WHEN lateness < 3600 THEN 'under_1h' WHEN lateness < 86400 THEN 'under_1d'
                  ELSE 'over_1d' END AS bucket, lateness
      FROM (SELECT ts, epoch_us(ingested_at - ts) / 1e6 AS lateness FROM r)),
b AS (SELECT unnest(['ahead', 'under_1m', 'under_1h', 'under_1d', 'over_1d', 'no_time']) AS bucket)
SELECT b.bucket, CAST(count(l.bucket) AS BIGINT) AS readings, CAST(max(l.lateness) AS DOUBLE) AS max_seconds
FROM b LEFT JOIN l USING (bucket) GROUP BY b.bucket
"""


def scheduled_zone_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Zone totals as each scheduled run would have seen them."""
    return timeseries.scheduled_zone_stats(_readings(spark, folder))


SCHEDULED_ZONE_STATS_SQL = f"""
WITH r AS (SELECT *, date_trunc('hour', ts) + INTERVAL 1 HOUR AS nh
           FROM (SELECT *, {EVENT_TS} AS ts FROM sensor_readings) WHERE ts IS NOT NULL),
s AS (SELECT *, CASE WHEN hour(nh) BETWEEN 1 AND 4 THEN date_trunc('day', nh) + INTERVAL 5 HOUR ELSE nh END AS slot
      FROM r),
g AS (SELECT slot, zone, sum(vehicleCount) AS v, sum({real('occupancyRate')}) AS os,
             count({real('occupancyRate')}) AS oc FROM s GROUP BY slot, zone)
SELECT slot, zone,
       CAST(sum(v) OVER w AS BIGINT) AS total_vehicles,
       CASE WHEN sum(oc) OVER w > 0 THEN CAST(sum(os) OVER w AS DOUBLE) / sum(oc) OVER w END AS avg_occupancy
FROM g WINDOW w AS (PARTITION BY zone ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def congestion_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal runs of consecutive congested readings per road."""
    return sequences.congestion_episodes(_readings(spark, folder))


CONGESTION_EPISODES_SQL = f"""
WITH r AS (SELECT roadId, seq, ts, {CONGESTED} AS c
           FROM (SELECT *, {EVENT_TS} AS ts FROM sensor_readings) WHERE ts IS NOT NULL AND roadId IS NOT NULL),
n AS (SELECT *, sum(CASE WHEN c THEN 0 ELSE 1 END) OVER (PARTITION BY roadId ORDER BY ts, seq) AS grp FROM r)
SELECT roadId, arg_min_null(seq, (ts, seq)) AS start_seq, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings
FROM n WHERE c GROUP BY roadId, grp
"""


def sensor_silence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of more than an hour between two readings of a sensor."""
    return sequences.sensor_silence_gaps(_readings(spark, folder), gap_seconds=3600)


SENSOR_SILENCE_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT sensorId, {EVENT_TS} AS ts FROM sensor_readings),
p AS (SELECT sensorId, lag(ts) OVER (PARTITION BY sensorId ORDER BY ts) AS gap_start, ts AS gap_end
      FROM d WHERE sensorId IS NOT NULL AND ts IS NOT NULL)
SELECT sensorId, gap_start, gap_end, epoch_us(gap_end - gap_start) / 1e6 AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND epoch_us(gap_end - gap_start) > CAST(3600000000 AS BIGINT)
"""


def road_type_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Road types claimed per road and the dominant one."""
    return quality.road_type_consistency(_readings(spark, folder))


ROAD_TYPE_CONSISTENCY_SQL = """
WITH c AS (SELECT roadId, roadType, count(*) AS n FROM sensor_readings
           WHERE roadId IS NOT NULL AND roadType IS NOT NULL GROUP BY 1, 2)
SELECT roadId, count(*) AS types, arg_min_null(roadType, (-n, roadType)) AS main_type,
       CAST(max(n) AS DOUBLE) / sum(n) AS main_share
FROM c GROUP BY roadId
"""


def canonical_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical value and reading count of every raw zone and road-type spelling."""
    return quality.canonical_labels(_readings(spark, folder))


def sensor_label_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that disagree with the place where their sensor is registered, per sensor and registry entry."""
    return quality.sensor_label_drift(_readings(spark, folder), read_table(spark, folder, "sensor_installs"))


def dedup_redelivered_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Landed readings without redelivered copies (first arrival kept)."""
    return quality.dedup_redelivered_readings(_readings(spark, folder))


DEDUP_REDELIVERED_READINGS_SQL = """
SELECT min(seq) AS seq, sensorId, roadId, roadType, zone, vehicleCount, averageSpeed, occupancyRate, eventTime,
       arg_min(ingested_at, seq) AS ingested_at
FROM sensor_readings
GROUP BY sensorId, roadId, roadType, zone, vehicleCount, averageSpeed, occupancyRate, eventTime
"""


def approx_distinct_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct sensors per zone."""
    return sketches.approx_distinct_sensors(_readings(spark, folder))


def approx_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate speed median, p90 and p99 per road."""
    return sketches.approx_speed_quantiles(_readings(spark, folder))


def approx_hot_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten sensors sending the most readings."""
    return sketches.hot_sensors(_readings(spark, folder), k=10)


def latest_gauges(spark: SparkSession, folder: str) -> DataFrame:
    """Current gauges per label set."""
    return gauges.latest_gauges(_readings(spark, folder))


LATEST_GAUGES_SQL = f"""
SELECT roadId, zone, roadType, arg_max_null(vehicleCount, (ts, seq)) AS vehicleCount,
       arg_max_null(averageSpeed, (ts, seq)) AS averageSpeed, arg_max_null(occupancyRate, (ts, seq)) AS occupancyRate,
       max(ts) AS ts
FROM (SELECT *, {EVENT_TS} AS ts FROM sensor_readings) WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""

SNAPSHOT_AT = dt.datetime(2026, 3, 20, 18, 0, 0)


def snapshot_at(spark: SparkSession, folder: str) -> DataFrame:
    """Gauges as they stood at 2026-03-20 18:00 local."""
    return gauges.snapshot_at(_readings(spark, folder), SNAPSHOT_AT)


SNAPSHOT_AT_SQL = LATEST_GAUGES_SQL.replace(
    "WHERE ts IS NOT NULL", "WHERE ts IS NOT NULL AND ts <= TIMESTAMP '2026-03-20 18:00:00'"
)


def registered_gauges(spark: SparkSession, folder: str) -> DataFrame:
    """Gauges as the exporter publishes them (first key owns a label set)."""
    return gauges.registered_gauges(_readings(spark, folder))


REGISTERED_GAUGES_SQL = f"""
WITH r AS (SELECT *, {EVENT_TS} AS ts FROM sensor_readings),
k AS (SELECT sensorId, roadId, zone, arg_min_null(roadType, (ts, seq)) AS labelType, min((ts, seq)) AS first,
             arg_max_null(vehicleCount, (ts, seq)) AS vc, arg_max_null(averageSpeed, (ts, seq)) AS sp,
             arg_max_null(occupancyRate, (ts, seq)) AS oc, max(ts) AS last_ts
      FROM r WHERE ts IS NOT NULL GROUP BY sensorId, roadId, zone)
SELECT roadId, zone, labelType AS roadType, arg_min_null(sensorId, first) AS sensorId,
       arg_min_null(vc, first) AS vehicleCount, arg_min_null(sp, first) AS averageSpeed,
       arg_min_null(oc, first) AS occupancyRate, arg_min_null(last_ts, first) AS ts
FROM k GROUP BY roadId, zone, labelType
"""

RESAMPLE_START = dt.datetime(2026, 3, 27, 0, 0, 0)
RESAMPLE_END = dt.datetime(2026, 3, 28, 0, 0, 0)
RESAMPLE_STEP_SECONDS = 600


def resample_gauges(spark: SparkSession, folder: str) -> DataFrame:
    """Gauges on a 10-minute grid over 2026-03-27, values carried forward."""
    return gauges.resample_gauges(_readings(spark, folder), RESAMPLE_START, RESAMPLE_END, RESAMPLE_STEP_SECONDS)


RESAMPLE_GAUGES_SQL = f"""
WITH r AS (SELECT roadId, zone, roadType, vehicleCount, averageSpeed, occupancyRate, ts, seq
           FROM (SELECT *, {EVENT_TS} AS ts FROM sensor_readings) WHERE ts IS NOT NULL),
t AS (SELECT unnest(generate_series(TIMESTAMP '2026-03-27 00:00:00', TIMESTAMP '2026-03-28 00:00:00',
                                    INTERVAL 10 MINUTE)) AS tick),
l AS (SELECT DISTINCT roadId, zone, roadType FROM r)
SELECT t.tick, l.roadId, l.zone, l.roadType,
       arg_max_null(r.vehicleCount, (r.ts, r.seq)) AS vehicleCount,
       arg_max_null(r.averageSpeed, (r.ts, r.seq)) AS averageSpeed,
       arg_max_null(r.occupancyRate, (r.ts, r.seq)) AS occupancyRate
FROM t CROSS JOIN l JOIN r ON r.roadId IS NOT DISTINCT FROM l.roadId AND r.zone IS NOT DISTINCT FROM l.zone
     AND r.roadType IS NOT DISTINCT FROM l.roadType AND r.ts <= t.tick
GROUP BY 1, 2, 3, 4
"""


def readings_to_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Three metric samples per reading."""
    return gauges.readings_to_samples(_readings(spark, folder))


READINGS_TO_SAMPLES_SQL = """
SELECT seq, roadId, zone, roadType, 'traffic_vehicles' AS metric, CAST(vehicleCount AS DOUBLE) AS value
FROM sensor_readings
UNION ALL SELECT seq, roadId, zone, roadType, 'traffic_speed', averageSpeed FROM sensor_readings
UNION ALL SELECT seq, roadId, zone, roadType, 'traffic_occupancy', occupancyRate FROM sensor_readings
"""


def series_names(spark: SparkSession, folder: str) -> DataFrame:
    """Gauge key and legend texts per distinct sensor and label combination."""
    return gauges.series_names(_readings(spark, folder))


SERIES_NAMES_SQL = """
SELECT DISTINCT sensorId, roadId, zone, roadType,
       coalesce(sensorId, '') || '-' || coalesce(roadId, '') || '-' || coalesce(zone, '') AS gauge_key,
       coalesce(zone, '') || ' - ' || coalesce(roadId, '') AS zone_legend,
       coalesce(roadId, '') || ' (' || coalesce(roadType, '') || ')' AS type_legend
FROM sensor_readings
"""


def congestion_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """A congestion classifier fitted on readings, with its held-out quality."""
    from roadpulse.operators import models

    return models.congestion_classifier(_readings(spark, folder))


def road_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-hour vehicle forecast per road from its hourly history."""
    from roadpulse.operators import models

    return models.road_volume_forecast(_readings(spark, folder))


def road_congestion_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of congested readings per road."""
    return kpis.congestion_rate(_readings(spark, folder), by="roadId")


ROAD_CONGESTION_RATE_SQL = CONGESTION_RATE_SQL.replace("zone", "roadId")


def daily_zone_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """Congested share of readings per zone and event date."""
    return timeseries.daily_zone_congestion(_readings(spark, folder))


DAILY_ZONE_CONGESTION_SQL = f"""
SELECT CAST(ts AS DATE) AS dt, zone, count(*) AS readings, CAST(count_if({CONGESTED}) AS BIGINT) AS congested,
       CAST(count_if({CONGESTED}) AS DOUBLE) / count(*) AS rate
FROM (SELECT *, {EVENT_TS} AS ts FROM sensor_readings) WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def sensor_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor counts, span, unusable times, out-of-domain readings and redeliveries."""
    return quality.sensor_health(_readings(spark, folder))


SENSOR_HEALTH_SQL = f"""
WITH r AS (SELECT *, {EVENT_TS} AS ts,
                  coalesce((zone IS NOT NULL AND zone NOT IN ('Quartier-Gare', 'Plateau-Est', 'Cité-Nord',
                                                           'Parc-Logistique', 'Vieux-Port', 'Colline-Ouest'))
                        OR (roadType IS NOT NULL AND roadType NOT IN ('Autoroute', 'Boulevard', 'Avenue', 'Rue'))
                        OR (vehicleCount IS NOT NULL AND (vehicleCount < 0 OR vehicleCount > 119))
                        OR NOT isfinite(averageSpeed) OR NOT isfinite(occupancyRate)
                        OR averageSpeed < 0 OR occupancyRate < 0 OR occupancyRate > 100, false) AS bad
           FROM sensor_readings WHERE sensorId IS NOT NULL),
d AS (SELECT sensorId, count(*) AS copies, any_value(ts) AS ts, bool_or(bad) AS bad FROM r
      GROUP BY sensorId, roadId, roadType, zone, vehicleCount, averageSpeed, occupancyRate, eventTime)
SELECT sensorId, CAST(sum(copies) AS BIGINT) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(sum(CASE WHEN ts IS NULL THEN copies ELSE 0 END) AS BIGINT) AS no_time,
       CAST(sum(CASE WHEN bad THEN copies ELSE 0 END) AS BIGINT) AS out_of_domain,
       CAST(sum(copies) - count(*) AS BIGINT) AS redeliveries
FROM d GROUP BY sensorId
"""
