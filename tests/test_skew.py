"""A busy device or trip is spread over many tasks rather than processed by one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadtrace.operators.cleaning import clean_reports_by_device
from roadtrace.operators.movement import number_points, rolling_movement, trip_steps
from roadtrace.sources.tables import read_table


@pytest.fixture()
def no_coalescing(spark):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def _tasks_of_busiest_key(df, key, needed):
    # Keep a windowed column: otherwise column pruning drops the windows and their shuffle.
    rows = df.select(key, F.spark_partition_id().alias("task"), needed).collect()
    tasks: dict = {}
    for row in rows:
        tasks.setdefault(row[0], []).append(row[1])
    busiest = max(tasks.values(), key=len)
    return len(set(busiest))


def test_cleaning_spreads_a_busy_device(spark, sf001, no_coalescing):
    reports = read_table(spark, sf001, "fix_reports")
    assert _tasks_of_busiest_key(clean_reports_by_device(reports, bucket_width=64), "user_id", "seq") > 1


def test_rolling_mean_spreads_a_busy_device(spark, sf001, no_coalescing):
    points = number_points(clean_reports_by_device(read_table(spark, sf001, "fix_reports")))
    rolled = rolling_movement(points, n=5, chunk_size=64)
    assert _tasks_of_busiest_key(rolled, "user_id", "mean_step_m") > 1


def test_trip_steps_spread_a_long_trip(spark, sf001, no_coalescing):
    trips = read_table(spark, sf001, "trips")
    steps = trip_steps(trips, bucket_seconds=60)
    assert _tasks_of_busiest_key(steps, "tripId", "step_m") > 1
    by_day = {r.id: r.step_m for r in trip_steps(trips).collect()}
    by_minute = {r.id: r.step_m for r in steps.collect()}
    assert by_day == by_minute
