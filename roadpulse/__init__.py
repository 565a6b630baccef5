"""roadpulse: road-sensor traffic analytics on Apache Spark.

Readings from roadside sensors (vehicle count, mean speed, detector occupancy)
arrive on a topic, land in a raw JSON zone and feed two kinds of results:

* batch KPIs over all history (speed per road, totals per zone, congestion
  listing, scheduled and incremental variants, data-quality checks), and
* live views over gauges and scraped metric samples (latest values,
  resampled series, busiest series, congestion status, zone share).

Every operator is a plain function from DataFrame to DataFrame built from
Spark SQL expressions, so the same code runs in batch and in Structured
Streaming and Catalyst plans it end to end.
"""

__all__ = ["schema", "session"]
