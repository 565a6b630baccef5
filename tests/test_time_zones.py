"""Results do not depend on the session time zone: wall times stay wall times, instants stay instants."""

import pytest

from roadpulse.plans import dashboard, ingest, readings

JOBS = [
    readings.hourly_road_volume,
    readings.scheduled_zone_stats,
    readings.sensor_silence_gaps,
    readings.resample_gauges,
    readings.arrival_lateness,
    readings.congestion_episodes,
    readings.daily_road_speed,
    readings.hour_of_day_profile,
    readings.run_report,
    readings.snapshot_at,
    readings.registered_gauges,
    readings.parse_event_time_job,
    dashboard.congestion_status,
    dashboard.rank_series,
    dashboard.congested_count,
    dashboard.scrape_gaps,
    ingest.batch_file_names,
    ingest.upsert_gauge_table,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_another_session_zone(spark, sf_tiny, job):
    before = sorted(map(str, job(spark, sf_tiny).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted(map(str, job(spark, sf_tiny).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
