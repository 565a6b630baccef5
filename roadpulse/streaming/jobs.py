"""Streaming jobs over the topic, landed readings and scraped samples.

Every job takes a streaming DataFrame, an output folder and a checkpoint
folder, and returns the started ``StreamingQuery``. Outputs are either
append-only file sinks (exactly once through the checkpoint) or tables
rewritten per micro-batch from aggregate state; a replayed micro-batch
rewrites the same content, so restarts never duplicate or lose rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadpulse.functions.predicates import is_congested
from roadpulse.functions.timefmt import instant_to_local, ntz_micros, parse_event_time
from roadpulse.operators import dashboard
from roadpulse.operators.gauges import MEASURES
from roadpulse.schema import LABELS, SERIES, WIRE_FIELDS
from roadpulse.sources.topic import decoded_records


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None):
    """A stream writer with its checkpoint; without a trigger it processes what is there and stops."""
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True}))


def decoded_topic(messages: DataFrame) -> DataFrame:
    """Records with a value, decoded into readings (faulty records flagged ``corrupt``)."""
    return decoded_records(messages.filter(F.col("value").isNotNull())).select(
        "partition", "offset", *WIRE_FIELDS, "corrupt"
    )


def land_topic_to_raw_zone(messages: DataFrame, raw_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every record with a value, decoded, to the raw zone as JSON files."""
    return _writer(decoded_topic(messages), checkpoint, trigger).format("json").outputMode("append").start(raw_dir)


def stream_congestion_listing(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each congested record to a Parquet listing as it arrives."""
    listing = decoded_topic(messages).filter(is_congested()).select(
        "partition", "offset", "eventTime", "roadId", "zone", "averageSpeed", "occupancyRate"
    )
    return _writer(listing, checkpoint, trigger).format("parquet").outputMode("append").start(out)


def _overwrite_each_batch(out: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return write


def stream_zone_totals(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running vehicle total and mean occupancy per zone, republished after every micro-batch.

    The state is one row of partial sums per zone value; the published table is
    rewritten from it each batch.
    """
    totals = decoded_topic(messages).groupBy("zone").agg(
        F.sum("vehicleCount").cast("bigint").alias("total_vehicles"),
        F.sum("occupancyRate").alias("occupancy_sum"),
        F.count("occupancyRate").alias("occupancy_n"),
    )
    published = totals.select(
        "zone", "total_vehicles", F.try_divide(F.col("occupancy_sum"), F.col("occupancy_n")).alias("avg_occupancy")
    )
    return _writer(published, checkpoint, trigger).outputMode("complete").foreachBatch(_overwrite_each_batch(out)).start()


def stream_latest_gauges(readings: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Latest measures per label set, whatever the arrival order, republished after every batch."""
    timed = readings.withColumn("ts", parse_event_time("eventTime")).filter(F.col("ts").isNotNull())
    latest = timed.groupBy(*LABELS).agg(F.max(F.struct("ts", "seq", *MEASURES)).alias("last"))
    table = latest.select(*LABELS, *[F.col(f"last.{m}").alias(m) for m in MEASURES], F.col("last.ts").alias("ts"))
    return _writer(table, checkpoint, trigger).outputMode("complete").foreachBatch(_overwrite_each_batch(out)).start()


def record_identity() -> list:
    """Fixed-size identity of a record's key and value: SHA-256 of each (a null key stays null)."""
    return [F.sha2(F.col("key"), 256).alias("key_digest"), F.sha2(F.col("value"), 256).alias("value_digest")]


def stream_drop_retries(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """First record (least partition, offset) of each distinct key and value.

    State keeps one row per distinct (key, value) digest pair. Each micro-batch
    appends the rows it changed under its own epoch folder (rewritten if the
    batch is replayed); ``read_first_records`` folds them to the final answer.
    """
    firsts = (
        messages.filter(F.col("value").isNotNull())
        .select(*record_identity(), "partition", "offset")
        .groupBy("key_digest", "value_digest")
        .agg(F.min(F.struct("partition", "offset")).alias("first"))
    )

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/epoch={epoch_id}")

    return _writer(firsts, checkpoint, trigger).outputMode("update").foreachBatch(write).start()


def read_first_records(spark, out: str) -> DataFrame:
    """The current answer of ``stream_drop_retries``: updates folded by least (partition, offset)."""
    updates = spark.read.parquet(out)
    return (
        updates.groupBy("key_digest", "value_digest")
        .agg(F.min("first").alias("first"))
        .select(F.col("first.partition").alias("partition"), F.col("first.offset").alias("offset"))
    )


COUNT_BATCH_OUTPUT = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("first_offset", T.LongType()),
        T.StructField("last_offset", T.LongType()),
        T.StructField("records", T.LongType()),
    ]
)
COUNT_BATCH_STATE = T.StructType(
    [T.StructField("next_batch", T.LongType()), T.StructField("pending", T.ArrayType(T.LongType()))]
)


def _cut_batches(size: int):
    def cut(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (partition,) = key
        next_batch, pending = (state.get if state.exists else (0, []))
        offsets = sorted(list(pending or []) + [int(o) for pdf in pdfs for o in pdf["offset"]])
        full = len(offsets) // size
        rows = []
        for i in range(full):
            chunk = offsets[i * size : (i + 1) * size]
            rows.append((partition, next_batch + i, chunk[0], chunk[-1], size))
        state.update((next_batch + full, offsets[full * size :]))
        yield pd.DataFrame(rows, columns=[f.name for f in COUNT_BATCH_OUTPUT.fields])

    return cut


def stream_count_batches(
    messages: DataFrame, out: str, checkpoint: str, size: int = 10, trigger: dict | None = None
) -> StreamingQuery:
    """Emit each partition's full batches of ``size`` records once; hold the remainder in state.

    Records of a partition must arrive in offset order across micro-batches, as
    a topic delivers them. The state per partition is the next batch number and
    fewer than ``size`` pending offsets. Each call of the state function sees
    one partition's records of one micro-batch, so bound micro-batches with
    ``maxOffsetsPerTrigger`` (or ``maxFilesPerTrigger``) on the source.
    """
    batches = messages.select("partition", "offset").groupBy("partition").applyInPandasWithState(
        _cut_batches(size), COUNT_BATCH_OUTPUT, COUNT_BATCH_STATE, "append", GroupStateTimeout.NoTimeout
    )
    return _writer(batches, checkpoint, trigger).format("parquet").outputMode("append").start(out)


def event_instant(ts_local, utc_offset_hours: int = 1):
    """The UTC instant of a local wall time at a fixed offset, as a timestamp (watermarks need one)."""
    return F.timestamp_micros(ntz_micros(ts_local) - F.lit(utc_offset_hours * 3_600_000_000))


def stream_hourly_road_volume(
    messages: DataFrame,
    out: str,
    checkpoint: str,
    allowed_lateness: str = "6 hours",
    utc_offset_hours: int = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Vehicles and readings per road and event-time hour, each hour emitted once it is closed.

    An hour closes when the watermark (latest event time seen minus
    ``allowed_lateness``) passes its end; readings later than that are
    dropped, so size the allowance from the arrival-lateness profile.
    """
    readings = decoded_topic(messages).withColumn("ts", parse_event_time("eventTime"))
    timed = readings.filter(F.col("ts").isNotNull() & F.col("roadId").isNotNull()).withColumn(
        "event_at", event_instant(F.col("ts"), utc_offset_hours)
    )
    hourly = (
        timed.withWatermark("event_at", allowed_lateness)
        .groupBy(F.window("event_at", "1 hour").alias("w"), "roadId")
        .agg(F.sum("vehicleCount").cast("bigint").alias("vehicles"), F.count(F.lit(1)).alias("readings"))
    )
    local_hour = instant_to_local(F.col("w.start"), utc_offset_hours)
    table = hourly.select("roadId", local_hour.alias("hour"), "vehicles", "readings")
    return _writer(table, checkpoint, trigger).format("parquet").outputMode("append").start(out)


def dashboard_panels(gauges: DataFrame) -> DataFrame:
    """The seven live panels from the latest sample per series, in one long table.

    ``gauges`` holds one row per series (its latest sample), which is all an
    instant query within the lookback needs.
    """
    label = F.concat_ws(" | ", *[F.coalesce(F.col(c), F.lit("")) for c in ["zone", "roadId", "roadType"]])
    bands = dashboard.threshold_bands(gauges)
    per_series = bands.filter(F.col("metric").isin("traffic_vehicles", "traffic_speed", "traffic_occupancy")).select(
        F.col("metric").alias("panel"), label.alias("item"), "value", "band"
    )
    status = dashboard.congestion_status(gauges).select(
        F.lit("congestion_status").alias("panel"), "status", F.col("congested").cast("double").alias("value"), "band"
    ).withColumnRenamed("status", "item")
    top = dashboard.top_series(gauges).select(
        F.lit("top_series").alias("panel"), label.alias("item"), "value",
        dashboard.band(F.col("value"), (("green", [(30, "yellow"), (70, "red")]))).alias("band"),
    )
    share = dashboard.zone_share(gauges).select(
        F.lit("zone_share").alias("panel"), F.coalesce("zone", F.lit("")).alias("item"), F.col("percent").alias("value"),
        F.lit(None).cast("string").alias("band"),
    )
    by_type = dashboard.speed_by_road_type(gauges).select(
        F.lit("speed_by_road_type").alias("panel"), F.coalesce("roadType", F.lit("")).alias("item"),
        F.col("avg_speed").alias("value"), F.lit(None).cast("string").alias("band"),
    )
    return per_series.unionByName(status).unionByName(top).unionByName(share).unionByName(by_type)


def live_dashboard_refresh(
    samples: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the latest sample per series as state and republish all panels after each batch.

    Run with ``trigger={"processingTime": "5 seconds"}`` for the live five-second refresh.
    """
    latest = samples.groupBy(*SERIES).agg(F.max(F.struct("scraped_at", "value")).alias("last"))
    gauges = latest.select(*SERIES, F.col("last.scraped_at").alias("scraped_at"), F.col("last.value").alias("value"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        # The gauge table is published first; the panels are computed from it as stored.
        batch.write.mode("overwrite").parquet(f"{out}/gauges")
        stored = batch.sparkSession.read.parquet(f"{out}/gauges")
        dashboard_panels(stored).write.mode("overwrite").parquet(f"{out}/panels")

    return _writer(gauges, checkpoint, trigger).outputMode("complete").foreachBatch(publish).start()

