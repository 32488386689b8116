"""Point-table operators on edge cases: single points, null positions, ties and legacy times."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from roadtrace.operators.movement import movement_check, trip_distance, trip_steps
from roadtrace.operators.reports import legacy_top_speed_by_day, legacy_valid_points
from roadtrace.operators.trips import dedupe_trip_points, plain_decimal, trip_lines, trip_wkt
from roadtrace.plans.flows import reports_to_trip_lines
from roadtrace.schemas import FIX_REPORTS, LEGACY_POINTS, TRIPS
from roadtrace.sources.tables import read_table

T0 = datetime(2024, 1, 1, 12, 0, 0)


def _trips(spark, rows):
    return spark.createDataFrame(
        [(i, trip, 1, None if lat is None else Decimal(str(lat)), None if lon is None else Decimal(str(lon)),
          1.0, speed, T0.replace(second=sec), T0) for i, trip, lat, lon, speed, sec in rows], TRIPS)


def test_lines_handle_single_points_nulls_and_ties(spark):
    trips = _trips(spark, [(1, 10, 44.21, -93.37, 2.0, 0),
                           (2, 20, 44.21, -93.37, 2.0, 0), (3, 20, None, -93.3, None, 1), (4, 20, 0, 0, 4.0, 1),
                           (6, 20, 44.3, -93.2, 6.0, 2), (5, 20, 44.4, -93.1, 8.0, 2)])
    lines = {r.tripId: r for r in trip_lines(trips).collect()}
    assert lines[10].tripLine is None and lines[10].points == 1
    line = json.loads(lines[20].tripLine)
    assert line["type"] == "LineString"
    assert line["coordinates"] == [[-93.37, 44.21], [0, 0], [-93.1, 44.4], [-93.2, 44.3]]
    assert lines[20].points == 5 and lines[20].averageSpeed == 5.0
    wkt = {r.tripId: r.wkt for r in trip_wkt(trips).collect()}
    assert wkt[10] is None
    assert wkt[20] == ("LINESTRING(-93.37000000 44.21000000,0.00000000 0.00000000,"
                       "-93.10000000 44.40000000,-93.20000000 44.30000000)")


def test_steps_and_movement(spark):
    trips = _trips(spark, [(1, 1, 41.49008, -71.312796, 1.0, 0), (2, 1, 41.499498, -81.695391, 1.0, 1),
                           (3, 2, 0.0, 0.1, 1.0, 0), (4, 2, 0.0, 0.0, 1.0, 1), (5, 2, 0.0, 0.0, 1.0, 2),
                           (6, 3, 10.0, 10.0, 1.0, 0)])
    steps = {r.id: r.step_m for r in trip_steps(trips).collect()}
    assert steps[1] is None and int(steps[2]) == 866455 and steps[5] == 0.0
    moving = {r.tripId: r for r in movement_check(trips).collect()}
    assert moving[1].moving and abs(moving[2].mean_step_m - 5565.974539663679) < 1e-3
    assert moving[3].steps == 0 and moving[3].mean_step_m is None and moving[3].moving is None
    dist = {r.tripId: r for r in trip_distance(trips).collect()}
    assert dist[3].valid_points == 1 and dist[3].distance_m == 0.0 and 2 not in dist


def test_day_buckets_carry_the_previous_point(spark):
    rows = [(1, 1, 10.0, 10.0, 1.0, 0), (2, 1, 10.001, 10.0, 1.0, 0)]
    trips = spark.createDataFrame(
        [(i, t, Decimal(str(a)), Decimal(str(b)), 1.0, 1.0, datetime(2024, 1, d, 23, 59, 59), T0)
         for (i, t, a, b, _, _), d in zip(rows, (1, 3))],
        "id long, tripId long, lat decimal(11,8), lon decimal(11,8), altitude double, speed double, "
        "ts timestamp, updated_at timestamp").selectExpr("id", "tripId", "1L as userId", "lat", "lon", "altitude",
                                                         "speed", "ts", "updated_at")
    steps = {r.id: r.step_m for r in trip_steps(trips).collect()}
    assert steps[1] is None and abs(steps[2] - 110.6) < 1.0


def test_dedupe_is_idempotent(spark, sf001):
    trips = read_table(spark, sf001, "trips")
    once = dedupe_trip_points(trips)
    twice = dedupe_trip_points(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_legacy_local_days(spark):
    legacy = spark.createDataFrame([(1.0, 2.0, 10.0, "2024-01-01T23:30:00-05:00"), (1.0, 2.0, 20.0, "   "),
                                    (1.0, 2.0, 30.0, None), (0.0, 2.0, 5.0, "2024-01-01T01:00:00Z"),
                                    (1.0, 2.0, 40.0, "2024-02-30T00:00:00")], LEGACY_POINTS)
    days = {r.dt: r.speed_mph for r in legacy_top_speed_by_day(legacy).collect()}
    assert days == {date(2024, 1, 1): 10.0 * 2.237}
    points = legacy_valid_points(legacy).collect()
    assert len(points) == 4 and points[0].ts == datetime(2024, 1, 1, 23, 30, 0)
    assert [p.ts for p in points[1:]] == [None, None, None]


def test_zero_positions_print_plainly_in_any_mode(spark):
    row = spark.createDataFrame([(0.0, 0.5, -120.25)], "a double, b double, c double").select(
        *[F.col(c).cast("decimal(11,8)").alias(c) for c in "abc"])
    for mode in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", mode)
        assert tuple(row.select(*[plain_decimal(c) for c in "abc"]).first()) == ("0.00000000", "0.50000000", "-120.25000000")
    spark.conf.unset("spark.sql.ansi.enabled")


def test_reports_become_trip_lines(spark, tmp_path):
    """Four made-up reports of one trip; one repeats a position."""
    rows = [(5, n, 42, "TPV", 3, f"2024-06-01T12:00:0{n}Z", 10.0 + lat, 20.0, speed) for n, lat, speed in
            [(1, 0.0, 2.0), (2, 0.5, 4.0), (3, 0.5, 9.0), (4, 1.0, 6.0)]]
    given = spark.createDataFrame(rows, "user_id bigint, seq bigint, trip_id bigint, report_class string, mode bigint, "
                                        "fix_time string, lat double, lon double, speed double")
    given.select(*[(F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType)).alias(f.name)
                   for f in FIX_REPORTS.fields]).write.parquet(str(tmp_path / "fix_reports.parquet"))
    line = reports_to_trip_lines(spark, str(tmp_path)).first()
    path = json.loads(line.tripLine)
    assert (line.tripId, line.points, line.averageSpeed) == (42, 3, 4.0)
    assert (path.get("geometry") or path)["coordinates"] == [[20.0, 10.0], [20.0, 10.5], [20.0, 11.0]]
    assert (line.end_ts - line.start_ts).total_seconds() == 3
