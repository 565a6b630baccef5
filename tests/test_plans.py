"""Physical plans: filters reach the scan, projections prune columns, no nested-loop joins."""

import contextlib
import io

import pytest

from roadpulse.plans import dashboard, ingest, readings


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_congestion_bounds_reach_the_scan(spark, sf_tiny):
    plan = plan_text(readings.filter_congested(spark, sf_tiny))
    assert "LessThan(averageSpeed,30.0)" in plan and "GreaterThan(occupancyRate,50.0)" in plan


def test_listing_reads_only_its_columns(spark, sf_tiny):
    plan = plan_text(readings.congestion_listing(spark, sf_tiny))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    # seq may be read to spread a single-row-group table over the cores; nothing else beyond the listing.
    assert "ingested_at" not in schema and "sensorId" not in schema and "roadType" not in schema


JOBS = [
    readings.congestion_episodes,
    readings.sensor_silence_gaps,
    readings.resample_gauges,
    readings.registered_gauges,
    dashboard.congested_count_or_zero,
    dashboard.rank_series,
    dashboard.congested_series,
    ingest.duplicate_raw_files,
    ingest.validate_saved_zone_stats,
    ingest.count_batches,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_nested_loop_or_cartesian_joins(spark, sf_tiny, job):
    plan = plan_text(job(spark, sf_tiny))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
