"""Column names, domains and schemas of a road-sensor reading."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight fields a sensor sends for one reading, in wire order.
WIRE_FIELDS = [
    "sensorId",
    "roadId",
    "roadType",
    "zone",
    "vehicleCount",
    "averageSpeed",
    "occupancyRate",
    "eventTime",
]
TEXT_FIELDS = ["sensorId", "roadId", "roadType", "zone", "eventTime"]
INT_FIELDS = ["vehicleCount"]
DOUBLE_FIELDS = ["averageSpeed", "occupancyRate"]

# A gauge series is labelled by road, zone and road type.
LABELS = ["roadId", "zone", "roadType"]
MEASURES = ["vehicleCount", "averageSpeed", "occupancyRate"]
# A gauge is keyed by the sensor that set it, its road and its zone.
GAUGE_KEY = ["sensorId", "roadId", "zone"]

# A scraped series: metric name, gauge labels and the scrape target.
SAMPLE_LABELS = ["roadId", "zone", "roadType", "instance", "job"]
SERIES = ["metric"] + SAMPLE_LABELS

# Valid label values as sensors send them.
ZONES = ["Quartier-Gare", "Plateau-Est", "Cité-Nord", "Parc-Logistique", "Vieux-Port", "Colline-Ouest"]
ROAD_TYPES = ["Autoroute", "Boulevard", "Avenue", "Rue"]

# Metric names of the three gauges and the reading field behind each.
METRIC_OF_MEASURE = {
    "vehicleCount": "traffic_vehicles",
    "averageSpeed": "traffic_speed",
    "occupancyRate": "traffic_occupancy",
}

WIRE_SCHEMA = T.StructType(
    [
        T.StructField("sensorId", T.StringType()),
        T.StructField("roadId", T.StringType()),
        T.StructField("roadType", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("vehicleCount", T.IntegerType()),
        T.StructField("averageSpeed", T.DoubleType()),
        T.StructField("occupancyRate", T.DoubleType()),
        T.StructField("eventTime", T.StringType()),
    ]
)

READINGS_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType())]
    + list(WIRE_SCHEMA.fields)
    + [T.StructField("ingested_at", T.TimestampNTZType())]
)

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("roadId", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("roadType", T.StringType()),
        T.StructField("instance", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("scraped_at", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]
)
