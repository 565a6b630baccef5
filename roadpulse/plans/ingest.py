"""Jobs over the ingestion path: the topic, the raw zone and the lake tables they feed."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.timefmt import ntz_literal, parse_event_time
from roadpulse.operators import gauges, kpis
from roadpulse.operators.timeseries import with_event_ts
from roadpulse.plans.readings import LATEST_GAUGES_SQL, ZONE_STATS_SQL
from roadpulse.plans.sql_snippets import EVENT_TS
from roadpulse.schema import WIRE_FIELDS
from roadpulse.session import checkpoint_root, work_dir
from roadpulse.sources import lake, raw_zone, topic
from roadpulse.sources.tables import read_table

LOG = logging.getLogger(__name__)

TOPIC = "topic_messages"
RAW = "raw_batches"
READINGS = "sensor_readings"
SAVED_ZONE_STATS = "saved_zone_stats"


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records decoded into typed readings, malformed ones flagged."""
    return topic.decode_messages(read_table(spark, folder, TOPIC))


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Readings encoded as keyed topic records, stored so that a key stays in one partition."""
    records = topic.encode_messages(read_table(spark, folder, READINGS))
    out = work_dir(spark, "encoded_records")
    topic.write_keyed(records, out, partitions=8)
    return spark.read.parquet(out).select(*records.columns)


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Valid topic readings to the raw zone, rejected records to quarantine with their reason."""
    triaged = topic.triage_messages(read_table(spark, folder, TOPIC)).persist()
    run = work_dir(spark, "quarantine")
    valid = triaged.filter("valid").select("partition", "offset", *WIRE_FIELDS)
    valid.write.mode("overwrite").json(f"{run}/raw")
    rejected = triaged.filter(~F.col("valid")).select(
        "key", "value", "topic", "partition", "offset", "timestamp",
        "timestampType", "reason",
    )
    rejected.write.mode("overwrite").parquet(f"{run}/quarantine")
    triaged.unpersist()
    schema = "partition int, offset bigint"
    written_valid = spark.read.schema(schema).json(f"{run}/raw").select(
        "partition", "offset", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason")
    )
    written_rejected = spark.read.parquet(f"{run}/quarantine").select(
        "partition", "offset", F.lit(False).alias("valid"), "reason"
    )
    return written_valid.unionByName(written_rejected)


def count_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records cut into batches of ten per partition."""
    return topic.count_batches(read_table(spark, folder, TOPIC)).drop("timestamp")


COUNT_BATCHES_SQL = """
WITH n AS (SELECT partition, "offset", row_number() OVER (PARTITION BY partition ORDER BY "offset") - 1 AS num,
                  count(*) OVER (PARTITION BY partition) AS total
           FROM topic_messages)
SELECT partition, "offset", num // 10 AS batch_id, (num // 10 + 1) * 10 <= total AS is_full FROM n
"""


def batch_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Stable raw-zone file name per ten-record batch."""
    return topic.batch_file_names(read_table(spark, folder, TOPIC))


BATCH_FILE_NAMES_SQL = """
WITH n AS (SELECT partition, timestamp,
                  (row_number() OVER (PARTITION BY partition ORDER BY "offset") - 1) // 10 AS batch_id
           FROM topic_messages)
SELECT partition, batch_id,
       'traffic_' || strftime((max(timestamp) AT TIME ZONE 'UTC') + INTERVAL 1 HOUR, '%Y%m%d_%H%M%S')
       || '_' || partition || '-' || batch_id || '.json' AS file_name
FROM n GROUP BY partition, batch_id
"""


def scan_raw_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-zone files read into one row per reading, unreadable files flagged."""
    return raw_zone.scan_raw_zone(read_table(spark, folder, RAW))


def bad_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files to quarantine with the reason; copies of them are written to a quarantine folder."""
    files = read_table(spark, folder, RAW)
    bad = raw_zone.classify_raw_files(files).filter(F.col("reason").isNotNull())
    out = work_dir(spark, "raw_quarantine")
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("path", "reason")


def duplicate_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw files that repeat another file's content."""
    return raw_zone.duplicate_raw_files(read_table(spark, folder, RAW))


DUPLICATE_RAW_FILES_SQL = """
WITH k AS (SELECT path, modified_at, content FROM raw_batches WHERE content NOT IN ('', '[]')),
o AS (SELECT content, arg_min(path, (modified_at, path)) AS original_path FROM k GROUP BY content HAVING count(*) > 1)
SELECT k.path, o.original_path FROM k JOIN o USING (content) WHERE k.path <> o.original_path
"""


def raw_zone_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of the readable '.json' raw files."""
    return raw_zone.raw_readings(read_table(spark, folder, RAW))


def run_batch_kpis(files: DataFrame, out: str) -> DataFrame:
    """The batch KPI job over raw-zone files given as rows (a table or ``raw_zone.read_raw_files``).

    Files are parsed once and their readings kept for the four outputs written
    under ``out``: ``unreadable_files``, ``road_speed``, ``congestion_listing``
    and ``zone_stats`` (replaced on every run). The readings' schema and first
    rows are printed. Returns the saved zone table read back.
    """
    rows = raw_zone.read_once(files).persist()
    unreadable = rows.filter(~F.col("_readable")).select("path", "modified_at", "size_bytes")
    unreadable.write.mode("overwrite").parquet(f"{out}/unreadable_files")
    readings = rows.filter(F.col("position").isNotNull())
    saved = run_reading_kpis(readings.select("path", "position", *WIRE_FIELDS, F.col("_wrong_type").alias("corrupt")), out)
    rows.unpersist()
    return saved


def run_reading_kpis(readings: DataFrame, out: str) -> DataFrame:
    """The batch KPIs over readings, such as those a landing job wrote (``raw_zone.read_landed_readings``)."""
    readings.printSchema()
    readings.show(5, truncate=False)
    kpis.road_speed_stats(readings).write.mode("overwrite").parquet(f"{out}/road_speed")
    kpis.congestion_listing(readings).write.mode("overwrite").parquet(f"{out}/congestion_listing")
    return lake.overwrite_parquet(kpis.zone_stats(readings), f"{out}/zone_stats")


def batch_traffic_kpis(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The batch job: raw zone to road speeds, zone totals and the congestion listing; returns the saved zone table.

    Tables under ``out`` are replaced; by default they go to a new folder.
    """
    return run_batch_kpis(read_table(spark, folder, RAW), out or work_dir(spark, "batch_kpis"))


def validate_saved_zone_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The saved zone table checked against a recomputation from the raw zone.

    Returns the per-zone report and logs errors naming every zone that does not
    match; ``kpis.require_valid(report)`` turns the report into a failed run.
    """
    readings = raw_zone.raw_readings(read_table(spark, folder, RAW))
    report = kpis.validate_zone_stats(readings, read_table(spark, folder, SAVED_ZONE_STATS))
    # One row per zone, saved so that logging and returning it do not recompute the totals.
    checkpoint_root(spark)
    report = report.checkpoint()
    for text in kpis.mismatches(report):
        LOG.error(text)
    return report


def run_checked_kpis(files: DataFrame, out: str) -> DataFrame:
    """A scheduled run over raw-zone files: save zone stats under ``out``, verify them, report.

    Raises when the saved table does not match a recomputation from the raw
    zone; otherwise returns the one-row run report.
    """
    spark = files.sparkSession
    readings = raw_zone.raw_readings(files).persist()
    saved = lake.overwrite_parquet(kpis.zone_stats(readings), f"{out}/zone_stats")
    check = kpis.validate_zone_stats(readings, saved).agg(
        F.count(F.lit(1)).alias("zones_checked"), F.count_if(~F.col("ok")).alias("zones_mismatched")
    )
    summary, checked = kpis.run_report(readings), check.first()
    row = summary.first().asDict()
    readings.unpersist()
    row.update(checked.asDict(), ok=checked["zones_mismatched"] == 0)
    if not row["ok"]:
        raise RuntimeError(f"saved zone table does not match the raw zone: {row['zones_mismatched']} zones differ")
    schema = (
        summary.schema.add("zones_checked", T.LongType())
        .add("zones_mismatched", T.LongType())
        .add("ok", T.BooleanType())
    )
    return spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema)


def kpi_run_with_checks(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Scheduled run: save zone stats from the raw zone, verify the saved table, report; fails on mismatch.

    The table under ``out`` is replaced; by default it goes to a new folder.
    """
    return run_checked_kpis(read_table(spark, folder, RAW), out or work_dir(spark, "scheduled_run"))


def incremental_zone_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Zone totals kept up to date from newly landed raw files only, here in two updates split by file time."""
    files = read_table(spark, folder, RAW)
    cut = ntz_literal(dt.datetime(2026, 3, 14))
    store = work_dir(spark, "zone_totals")
    kpis.update_zone_totals(spark, store, files.filter(F.col("modified_at") < cut))
    kpis.update_zone_totals(spark, store, files.filter(F.col("modified_at") >= cut))
    # A rerun over files already folded in changes nothing.
    kpis.update_zone_totals(spark, store, files)
    return kpis.read_zone_totals(spark, store)


def write_zone_stats(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Replace the saved zone table at ``table`` (by default a new one) with current zone totals and return it as saved."""
    stats = kpis.zone_stats(read_table(spark, folder, READINGS))
    return lake.overwrite_parquet(stats, table or work_dir(spark, "traffic_zone_stats"))


WRITE_ZONE_STATS_SQL = ZONE_STATS_SQL


def write_raw_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Readings written partitioned by event date; returns readings per date as written."""
    readings = with_event_ts(read_table(spark, folder, READINGS)).withColumn("dt", F.to_date("ts"))
    out = work_dir(spark, "readings_by_date")
    lake.write_by_date(readings, out)
    return spark.read.parquet(out).groupBy("dt").agg(F.count(F.lit(1)).alias("readings"))


WRITE_RAW_PARTITIONED_SQL = f"""
SELECT CAST(ts AS DATE) AS dt, count(*) AS readings FROM (SELECT {EVENT_TS} AS ts FROM sensor_readings) GROUP BY 1
"""


def compact_raw_zone_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-zone readings rewritten as date-partitioned Parquet, read back whole."""
    readings = raw_zone.raw_readings(read_table(spark, folder, RAW)).drop("corrupt")
    readings = readings.withColumn("ts", parse_event_time("eventTime")).withColumn("dt", F.to_date("ts"))
    out = work_dir(spark, "raw_by_date")
    lake.write_by_date(readings, out)
    back = spark.read.parquet(out)
    return back.select("path", "position", *WIRE_FIELDS, "ts", "dt")


def write_raw_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Landed readings written back as one-line files of ten readings in arrival order."""
    batches = lake.batches_of_ten(read_table(spark, folder, READINGS)).persist()
    lake.write_one_file_per_row(batches, "content", work_dir(spark, "raw_batches_out"), "batch_id")
    return batches


def upsert_gauge_table(spark: SparkSession, folder: str) -> DataFrame:
    """A stored latest-value table built from early readings, then merged with later ones (twice)."""
    readings = read_table(spark, folder, READINGS)
    cut = ntz_literal(dt.datetime(2026, 3, 14))
    table = work_dir(spark, "gauge_table")
    gauges.write_gauge_version(table, gauges.latest_with_seq(readings.filter(F.col("ingested_at") < cut)), 0)
    later = readings.filter(F.col("ingested_at") >= cut)
    gauges.upsert_latest(spark, table, later)
    # A replayed merge of the same readings leaves the table unchanged.
    gauges.upsert_latest(spark, table, later)
    return gauges.read_gauge_table(spark, table).drop("seq")


UPSERT_GAUGE_TABLE_SQL = LATEST_GAUGES_SQL

