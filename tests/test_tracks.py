"""Rolling movement, standstill checks and trip splitting against plain loops."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadtrace.operators.cleaning import clean_reports, clean_reports_by_device
from roadtrace.operators.delivery import upload_batches
from roadtrace.operators.movement import (
    assign_trips, mark_standstill_checks, number_points, parkings, rolling_movement, standstill_checks,
)
from roadtrace.sources.tables import read_table
from tests.geodesy import geodesic_m_numpy


def _points(spark, rows):
    return spark.createDataFrame(rows, "user_id long, seq long, lat double, lon double, online boolean")


def test_upload_batches_of_eleven(spark):
    rows = [(1, 7, s) for s in range(1, 26)]
    points = spark.createDataFrame(rows, "user_id long, trip_id long, seq long")
    got = [(r.batch_no, r.points, r.first_seq, r.last_seq, r.complete)
           for r in upload_batches(points).orderBy("batch_no").collect()]
    assert got == [(0, 11, 1, 11, True), (1, 11, 12, 22, True), (2, 3, 23, 25, False)]


@pytest.fixture(scope="module")
def ten_points(spark):
    # Rows 1-5 move about 1 cm per step, rows 6-10 about 111 m; online at rows 5-8 and 10.
    lat = [10.0 + i * 1e-7 for i in range(5)] + [10.0 + 4e-7 + (i + 1) * 1e-3 for i in range(5)]
    online = [i in (5, 6, 7, 8, 10) for i in range(1, 11)]
    return _points(spark, [(1, i + 1, lat[i], -10.0, online[i]) for i in range(10)])


@pytest.mark.parametrize("chunk_size", [4, 1 << 20])
def test_checks_follow_online_rows(ten_points, chunk_size):
    moved = rolling_movement(number_points(ten_points), n=3, chunk_size=chunk_size)
    marked = mark_standstill_checks(moved, n=3, chunk_size=chunk_size, chunks_per_block=2)
    checks = [(r.check_no, r.point_no, r.still) for r in standstill_checks(marked).orderBy("check_no").collect()]
    assert checks == [(1, 5, True), (2, 8, False)]
    trips = [r.trip_no for r in assign_trips(marked).orderBy("seq").collect()]
    assert trips == [0] * 5 + [1] * 5


def test_trip_ids_are_non_negative_and_distinct(spark, ten_points):
    moved = rolling_movement(number_points(ten_points), n=3, chunk_size=4)
    trips = assign_trips(mark_standstill_checks(moved, n=3, chunk_size=4))
    ids = trips.groupBy("trip_no").agg(F.countDistinct("trip_id").alias("k"), F.min("trip_id").alias("t")).collect()
    assert all(r.k == 1 and r.t >= 0 for r in ids)
    assert len({r.t for r in ids}) == len(ids)


def _loop(pdf: pd.DataFrame, n: int, threshold: float):
    checks, trips, means = [], [], []
    for uid, g in pdf.sort_values(["user_id", "seq"]).groupby("user_id"):
        g = g.reset_index(drop=True)
        steps = np.r_[np.nan, geodesic_m_numpy(g.lat.values[:-1], g.lon.values[:-1], g.lat.values[1:],
                                               g.lon.values[1:])]
        need, k, trip = n, 0, 0
        for i in range(len(g)):
            p = i + 1
            trips.append((uid, int(g.seq[i]), trip))
            means.append((uid, int(g.seq[i]), np.mean(steps[p - n + 1:p]) if p >= n else np.nan))
            if p >= need and bool(g.online[i]):
                k += 1
                mean = np.mean(steps[p - n + 1:p])
                checks.append((uid, k, int(g.seq[i]), p, mean < threshold))
                trip += mean < threshold
                need = p + n
    return checks, trips, means


@pytest.mark.parametrize("scale,n,chunk_size,per_block", [("sf0.01", 5, 1 << 20, 512), ("sf0.001", 5, 6, 2),
                                                          ("sf0.01", 40, 41, 3)])
def test_against_plain_loop(spark, data_dir, scale, n, chunk_size, per_block):
    folder = f"{data_dir}/{scale}"
    points = number_points(clean_reports_by_device(read_table(spark, folder, "fix_reports"))).cache()
    checks, trips, means = _loop(points.toPandas(), n, 0.1)
    moved = rolling_movement(points, n=n, chunk_size=chunk_size)
    got_means = {(r.user_id, r.seq): r.mean_step_m for r in moved.collect()}
    for uid, seq, mean in means:
        value = got_means[(uid, seq)]
        assert (value is None and np.isnan(mean)) or np.isclose(value, mean, rtol=1e-9)
    marked = mark_standstill_checks(moved, n=n, chunk_size=chunk_size, chunks_per_block=per_block)
    got = sorted((r.user_id, r.check_no, r.seq, r.point_no, r.still) for r in standstill_checks(marked).collect())
    assert got == sorted(checks)
    got_trips = sorted((r.user_id, r.seq, r.trip_no) for r in assign_trips(marked).collect())
    assert got_trips == sorted(trips)
    assert any(c[4] for c in checks) and not all(c[4] for c in checks)


def test_upload_batches_match_per_trip_numbering(spark, sf001):
    points = clean_reports(read_table(spark, sf001, "fix_reports"))
    a = upload_batches(points)
    b = upload_batches(points, bucket_width=5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_distance_and_trip_summary_against_loops(spark, sf0001):
    from roadtrace.operators.movement import derived_trip_summary, device_daily_distance

    points = number_points(clean_reports_by_device(read_table(spark, sf0001, "fix_reports")))
    moved = rolling_movement(points, n=5).cache()
    pdf = moved.toPandas().sort_values(["user_id", "seq"])
    pdf["dt"] = pd.to_datetime(pdf["timestamp"], unit="s").dt.date
    expected = pdf.groupby(["user_id", "dt"]).agg(points=("seq", "size"), distance_m=("step_m", "sum"))
    got = {(r.user_id, r.dt): (r.points, r.distance_m) for r in device_daily_distance(moved).collect()}
    assert len(got) == len(expected)
    for (uid, dt), row in expected.iterrows():
        assert got[(uid, dt)][0] == row.points and np.isclose(got[(uid, dt)][1], row.distance_m, rtol=1e-9)
    trips = assign_trips(mark_standstill_checks(moved, n=5)).select("user_id", "seq", "trip_no").toPandas()
    merged = pdf.merge(trips, on=["user_id", "seq"]).sort_values(["user_id", "seq"])
    merged["first"] = merged.groupby(["user_id", "trip_no"]).cumcount() == 0
    merged["inner_step"] = merged["step_m"].where(~merged["first"], 0.0).fillna(0.0)
    want = merged.groupby(["user_id", "trip_no"]).agg(points=("seq", "size"), distance_m=("inner_step", "sum"))
    summary = {(r.user_id, r.trip_no): r for r in derived_trip_summary(assign_trips(
        mark_standstill_checks(moved, n=5))).collect()}
    assert len(summary) == len(want) and len(want) > len(pdf.user_id.unique())
    for (uid, trip_no), row in want.iterrows():
        got_row = summary[(uid, trip_no)]
        assert got_row.points == row.points and np.isclose(got_row.distance_m, row.distance_m, rtol=1e-9, atol=1e-9)


def test_capture_publishes_each_clean_point_once(spark, sf0001, tmp_path):
    from roadtrace.plans.tracks import assign_trips_job, capture_reports_to_queue
    from roadtrace.sources.wire import decode_points

    messages = capture_reports_to_queue(spark, sf0001, spool_output=str(tmp_path / "spool"),
                                        queue_output=str(tmp_path / "queue"))
    clean = clean_reports_by_device(read_table(spark, sf0001, "fix_reports"))
    assert messages.count() == clean.count() == messages.select("user_id", "seq").distinct().count()
    as_queue = messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                               F.lit("q").alias("topic"), F.lit(0).alias("partition"), F.col("seq").alias("offset"),
                               F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    decoded = decode_points(as_queue).select(F.col("offset").alias("seq"), F.col("userId").alias("user_id"),
                                              F.col("tripId").alias("trip_id"), "lat", "lon", "altitude", "speed",
                                              "timestamp")
    rows = messages.select("seq", "user_id", "trip_id", "lat", "lon", "altitude", "speed", "timestamp")
    assert decoded.exceptAll(rows).count() == 0 and rows.exceptAll(decoded).count() == 0
    trips = assign_trips_job(spark, sf0001)
    assert messages.select("user_id", "seq", "trip_no", "trip_id").exceptAll(trips).count() == 0
    spool = spark.read.parquet(str(tmp_path / "spool"))
    assert spool.count() % 11 == 0 and spool.count() <= messages.count()


def test_movement_by_keys_matches_a_loop(spark, sf0001):
    from roadtrace.operators.movement import movement_by_keys

    points = clean_reports_by_device(read_table(spark, sf0001, "fix_reports"))
    expected = {}
    for uid, g in points.toPandas().sort_values(["user_id", "seq"]).groupby("user_id"):
        steps = geodesic_m_numpy(g.lat.values[:-1], g.lon.values[:-1], g.lat.values[1:], g.lon.values[1:])
        expected[uid] = (len(steps), steps.mean() if len(steps) else None)
    for width in (1 << 20, 8):
        got = {r.user_id: (r.steps, r.mean_step_m) for r in movement_by_keys(points, bucket_width=width).collect()}
        assert got.keys() == expected.keys()
        for uid, (n, mean) in expected.items():
            assert got[uid][0] == n and (mean is None or np.isclose(got[uid][1], mean, rtol=1e-9))


def test_parkings_join_over_chunks(spark):
    """Windows of 3 points: runs of parked points, found across chunk borders, against a plain loop."""
    rng = np.random.default_rng(2)
    rows = []
    for device in (1, 2):
        lat = 10.0
        for n in range(1, 401):
            lat += 0.001 if rng.random() < 0.25 else 0.0
            rows.append((device, n * 2, lat, 5.0, n, True))
    points = spark.createDataFrame(rows, "user_id long, seq long, lat double, lon double, timestamp long, online boolean")
    moved = rolling_movement(number_points(points), n=3, chunk_size=16)
    got = sorted((r.user_id, r.first_seq, r.last_seq, r.points) for r in parkings(moved, n=3).collect())
    want = []
    for device in (1, 2):
        own = [r for r in rows if r[0] == device]
        parked = [False] * len(own)
        for i in range(2, len(own)):
            if own[i][2] == own[i - 1][2] == own[i - 2][2]:
                parked[i - 2:i + 1] = [True] * 3
        for i, now in enumerate(parked):
            if now and (i == 0 or not parked[i - 1]):
                end = next((j for j in range(i, len(own)) if not parked[j]), len(own)) - 1
                want.append((device, own[i][1], own[end][1], end - i + 1))
    assert got == want and len(want) > 10
