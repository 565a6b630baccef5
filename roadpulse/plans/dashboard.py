"""Jobs over scraped metric samples (``metric_samples``): the live dashboard panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import dashboard
from roadpulse.sources.tables import read_table

SAMPLES = "metric_samples"


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SAMPLES)


# Pieces of the expected-result SQL: distinct samples and each series' value at the latest scrape.
_SERIES = "metric, roadId, zone, roadType, instance, job"
_LABELS = "roadId, zone, roadType, instance, job"
_CURRENT = f"""
d AS (SELECT DISTINCT * FROM metric_samples),
T AS (SELECT max(scraped_at) AS t FROM metric_samples),
v AS (SELECT {_SERIES}, arg_max_null(value, scraped_at) AS value
      FROM d, T WHERE scraped_at > t - INTERVAL 5 MINUTE AND scraped_at <= t GROUP BY ALL),
cur AS (SELECT * FROM v WHERE isfinite(value))
"""
_AT_INSTANTS = f"""
d AS (SELECT DISTINCT * FROM metric_samples),
i AS (SELECT DISTINCT date_trunc('second', scraped_at) AS tick FROM metric_samples),
v AS (SELECT i.tick, {_SERIES}, arg_max_null(value, scraped_at) AS value
      FROM i JOIN d ON d.scraped_at >= i.tick - INTERVAL 299 SECOND AND d.scraped_at < i.tick + INTERVAL 1 SECOND
      GROUP BY ALL),
at_tick AS (SELECT * FROM v WHERE isfinite(value))
"""
_CONGESTED_SETS = f"""
sets AS (SELECT tick, {_LABELS},
                max(CASE WHEN metric = 'traffic_speed' THEN value END) AS speed,
                max(CASE WHEN metric = 'traffic_occupancy' THEN value END) AS occupancy
         FROM at_tick GROUP BY ALL),
counts AS (SELECT tick, count(*) AS congested FROM sets WHERE speed < 30 AND occupancy > 50 GROUP BY tick)
"""


def select_metric_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Speed samples below 30."""
    return dashboard.select_metric(_samples(spark, folder), "traffic_speed", below=30)


SELECT_METRIC_THRESHOLD_SQL = (
    "SELECT * FROM metric_samples WHERE metric = 'traffic_speed' AND value < 30 AND isfinite(value)"
)


def trailing_range(spark: SparkSession, folder: str) -> DataFrame:
    """Samples of the trailing five minutes up to the last scrape."""
    return dashboard.trailing_range(_samples(spark, folder))


TRAILING_RANGE_SQL = """
SELECT * FROM metric_samples
WHERE scraped_at BETWEEN (SELECT max(scraped_at) FROM metric_samples) - INTERVAL 5 MINUTE
                     AND (SELECT max(scraped_at) FROM metric_samples)
"""


def last_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' last real value."""
    return dashboard.last_not_null(_samples(spark, folder))


LAST_NOT_NULL_SQL = f"""
SELECT {_SERIES}, max(scraped_at) AS last_at, arg_max_null(value, scraped_at) AS value
FROM metric_samples WHERE isfinite(value) GROUP BY ALL
"""


def scrape_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Holes of more than one scrape in each series."""
    return dashboard.scrape_gaps(_samples(spark, folder))


SCRAPE_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT {_SERIES}, scraped_at FROM metric_samples),
p AS (SELECT {_SERIES}, lag(scraped_at) OVER (PARTITION BY {_SERIES} ORDER BY scraped_at) AS gap_start,
             scraped_at AS gap_end FROM d)
SELECT {_SERIES}, gap_start, gap_end,
       CAST(round((epoch_us(gap_end) - epoch_us(gap_start)) / 2e6) AS BIGINT) - 1 AS missed
FROM p WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 3000000
"""


def series_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Legend figures per label set over the trailing five minutes."""
    return dashboard.series_summary(_samples(spark, folder))


SERIES_SUMMARY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM metric_samples
           WHERE metric IN ('traffic_vehicles', 'traffic_speed') AND isfinite(value)
             AND scraped_at BETWEEN (SELECT max(scraped_at) FROM metric_samples) - INTERVAL 5 MINUTE
                                AND (SELECT max(scraped_at) FROM metric_samples))
SELECT {_LABELS},
       avg(CASE WHEN metric = 'traffic_vehicles' THEN value END) AS mean_vehicles,
       max(CASE WHEN metric = 'traffic_vehicles' THEN value END) AS max_vehicles,
       avg(CASE WHEN metric = 'traffic_speed' THEN value END) AS mean_speed,
       min(CASE WHEN metric = 'traffic_speed' THEN value END) AS min_speed
FROM r GROUP BY ALL
"""


def congested_series(spark: SparkSession, folder: str) -> DataFrame:
    """Label sets congested at the last scrape."""
    return dashboard.congested_series(_samples(spark, folder))


CONGESTED_SERIES_SQL = f"""
WITH {_CURRENT}
SELECT s.roadId, s.zone, s.roadType, s.instance, s.job, s.value AS speed
FROM cur s JOIN cur o ON s.roadId IS NOT DISTINCT FROM o.roadId AND s.zone IS NOT DISTINCT FROM o.zone
  AND s.roadType IS NOT DISTINCT FROM o.roadType AND s.instance IS NOT DISTINCT FROM o.instance
  AND s.job IS NOT DISTINCT FROM o.job
WHERE s.metric = 'traffic_speed' AND o.metric = 'traffic_occupancy' AND s.value < 30 AND o.value > 50
"""


def vehicles_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Current vehicles summed per zone."""
    return dashboard.vehicles_by_zone(_samples(spark, folder))


VEHICLES_BY_ZONE_SQL = f"""
WITH {_CURRENT}
SELECT zone, sum(value) AS vehicles FROM cur WHERE metric = 'traffic_vehicles' GROUP BY zone
"""


def zone_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's percentage of current vehicles."""
    return dashboard.zone_share(_samples(spark, folder))


ZONE_SHARE_SQL = f"""
WITH {_CURRENT}, z AS (SELECT zone, sum(value) AS vehicles FROM cur WHERE metric = 'traffic_vehicles' GROUP BY zone)
SELECT zone, vehicles, CASE WHEN sum(vehicles) OVER () = 0 THEN NULL
                            ELSE 100 * vehicles / sum(vehicles) OVER () END AS percent
FROM z
"""


def speed_by_road_type(spark: SparkSession, folder: str) -> DataFrame:
    """Current mean speed per road type."""
    return dashboard.speed_by_road_type(_samples(spark, folder))


SPEED_BY_ROAD_TYPE_SQL = f"""
WITH {_CURRENT}
SELECT roadType, avg(value) AS avg_speed FROM cur WHERE metric = 'traffic_speed' GROUP BY roadType
"""


def top_series(spark: SparkSession, folder: str) -> DataFrame:
    """The five vehicle series with the highest current value."""
    return dashboard.top_series(_samples(spark, folder), k=5)


TOP_SERIES_SQL = f"""
WITH {_CURRENT}
SELECT CAST(row_number() OVER (ORDER BY value DESC, roadId NULLS FIRST, zone NULLS FIRST, roadType NULLS FIRST,
                                        instance NULLS FIRST, job NULLS FIRST) AS INTEGER) AS rank,
       {_LABELS}, value
FROM cur WHERE metric = 'traffic_vehicles'
ORDER BY rank LIMIT 5
"""


def threshold_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Colour band of every current gauge value."""
    return dashboard.threshold_bands(_samples(spark, folder))


THRESHOLD_BANDS_SQL = f"""
WITH {_CURRENT}
SELECT {_SERIES}, value,
  CASE metric
    WHEN 'traffic_vehicles' THEN CASE WHEN value >= 80 THEN 'red' WHEN value >= 50 THEN 'yellow' ELSE 'green' END
    WHEN 'traffic_speed' THEN CASE WHEN value >= 50 THEN 'green' WHEN value >= 30 THEN 'yellow' ELSE 'red' END
    WHEN 'traffic_occupancy' THEN CASE WHEN value >= 85 THEN 'red' WHEN value >= 70 THEN 'orange'
                                       WHEN value >= 50 THEN 'yellow' ELSE 'green' END
  END AS band
FROM cur
"""


def congested_count(spark: SparkSession, folder: str) -> DataFrame:
    """Congested label sets at each instant where there is at least one."""
    return dashboard.congested_counts(_samples(spark, folder), keep_zero=False)


CONGESTED_COUNT_SQL = f"WITH {_AT_INSTANTS}, {_CONGESTED_SETS} SELECT tick, congested FROM counts"


def congested_count_or_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Congested label sets at every instant, 0 when none."""
    return dashboard.congested_counts(_samples(spark, folder), keep_zero=True)


CONGESTED_COUNT_OR_ZERO_SQL = f"""
WITH {_AT_INSTANTS}, {_CONGESTED_SETS}
SELECT i.tick, CAST(coalesce(c.congested, 0) AS BIGINT) AS congested FROM i LEFT JOIN counts c USING (tick)
"""


def congestion_status(spark: SparkSession, folder: str) -> DataFrame:
    """The status panel at the last instant."""
    return dashboard.congestion_status(_samples(spark, folder))


CONGESTION_STATUS_SQL = f"""
WITH {_AT_INSTANTS}, {_CONGESTED_SETS},
last AS (SELECT i.tick, CAST(coalesce(c.congested, 0) AS BIGINT) AS congested
         FROM i LEFT JOIN counts c USING (tick) ORDER BY i.tick DESC LIMIT 1)
SELECT congested,
       CASE WHEN congested >= 3 THEN 'Critique' WHEN congested >= 1 THEN 'Modéré' ELSE 'Fluide' END AS status,
       CASE WHEN congested >= 3 THEN 'red' WHEN congested >= 1 THEN 'orange' ELSE 'green' END AS band
FROM last
"""


def rank_series(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle series ranked by value at every instant."""
    return dashboard.rank_series(_samples(spark, folder))


RANK_SERIES_SQL = f"""
WITH {_AT_INSTANTS}
SELECT tick, {_LABELS}, value,
       CAST(row_number() OVER (PARTITION BY tick ORDER BY value DESC, roadId NULLS FIRST, zone NULLS FIRST,
                               roadType NULLS FIRST, instance NULLS FIRST, job NULLS FIRST) AS INTEGER) AS rank
FROM at_tick WHERE metric = 'traffic_vehicles'
"""


def top_series_table(spark: SparkSession, folder: str) -> DataFrame:
    """The top-five panel as displayed: Route, Type, Zone, Véhicules."""
    return dashboard.top_series_table(dashboard.top_series(_samples(spark, folder), k=5))


TOP_SERIES_TABLE_SQL = f"""
SELECT roadId AS Route, roadType AS Type, zone AS Zone, value AS "Véhicules" FROM ({TOP_SERIES_SQL}) ORDER BY rank
"""
