"""The cleaning chain on hand-made boundary cases, and its laws on the shared tables."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from roadtrace.operators.cleaning import clean_reports, clean_reports_by_device, drop_reasons
from roadtrace.schemas import FIX_REPORTS
from roadtrace.sources.tables import read_table
from tests.frames import assert_same_rows, spark_frame

# Made-up reports for the test: one device, positions A and B, fix times one second apart.
BASE = datetime(2024, 3, 1, 12, 0, 0, tzinfo=timezone.utc)
A = (41.5, -81.7)
B = (41.6, -81.8)


def _report(seq, cls, mode, time_text, age_s, pos, alt=100.0, speed=5.0, trip_id=7):
    fix = BASE + timedelta(seconds=seq)
    received = fix + timedelta(seconds=age_s) if age_s is not None else fix + timedelta(seconds=1)
    if time_text == "valid":
        time_text = fix.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"
    return (1, seq, trip_id, received, True, cls, mode, time_text, pos[0], pos[1], alt, speed)


@pytest.fixture(scope="module")
def boundary_reports(spark):
    rows = [
        _report(1, "SKY", 3, "valid", 1, A),
        _report(2, "TPV", 1, "valid", 1, A),
        _report(3, "TPV", None, "valid", 1, A),
        _report(4, "TPV", 3, None, None, A),
        _report(5, "TPV", 3, "2024-03-01 12:00:05", None, A),
        _report(6, "TPV", 2, "valid", 4.9, A),
        _report(7, "TPV", 3, "valid", 5.0, B),
        _report(8, "TPV", 3, "valid", 1, A),
        _report(9, "TPV", 3, "valid", 1, (0.0, -84.0)),
        _report(10, "TPV", 3, "valid", -60, B),
        _report(11, "TPV", 3, "valid", 1, A, alt=None, speed=None),
    ]
    return spark.createDataFrame(rows, FIX_REPORTS)


def test_boundary_cases_kept_rows(boundary_reports):
    kept = clean_reports(boundary_reports).orderBy("seq").collect()
    assert [r.seq for r in kept] == [6, 10, 11]
    last = kept[-1]
    assert (last.altitude, last.speed) == (0.0, 0.0)
    assert kept[0].timestamp == int((BASE + timedelta(seconds=6)).timestamp())


def test_boundary_cases_reasons(boundary_reports):
    reasons = {r.seq: r.reason for r in drop_reasons(boundary_reports).collect()}
    assert reasons == {1: "class", 2: "mode", 3: "mode", 4: "time", 5: "time", 7: "stale", 8: "repeat", 9: "empty"}


def test_zero_filter_off_keeps_equator_rows(boundary_reports):
    kept = [r.seq for r in clean_reports(boundary_reports, drop_empty=False).orderBy("seq").collect()]
    assert kept == [6, 9, 10, 11]


def test_repeat_test_ignores_time_speed_and_altitude(spark):
    rows = [_report(1, "TPV", 3, "valid", 1, A, alt=1.0), _report(2, "TPV", 3, "valid", 1, A, alt=2.0, speed=9.0),
            _report(3, "TPV", 3, "valid", 1, B), _report(4, "TPV", 3, "valid", 1, A)]
    kept = [r.seq for r in clean_reports(spark.createDataFrame(rows, FIX_REPORTS)).orderBy("seq").collect()]
    assert kept == [1, 3, 4]  # A, A, B, A keeps the first A, B and the last A


def test_copies_count_once_and_time_zones(spark):
    rows = [_report(1, "TPV", 3, "2024-03-01T14:00:01+02:00", 1, A), _report(1, "TPV", 3, "2024-03-01T14:00:01+02:00", 1, A),
            _report(2, "TPV", 3, "2024-03-01T12:00:02", 1, B)]
    kept = clean_reports(spark.createDataFrame(rows, FIX_REPORTS)).orderBy("seq").collect()
    assert [r.seq for r in kept] == [1, 2]
    assert kept[0].timestamp == int((BASE + timedelta(seconds=1)).timestamp())
    assert kept[1].timestamp == int((BASE + timedelta(seconds=2)).timestamp())


def test_impossible_dates_and_hours_are_bad_times(spark):
    rows = [_report(1, "TPV", 3, "2024-02-30T12:00:01Z", 1, A), _report(2, "TPV", 3, "2024-03-01T24:00:00Z", 1, A),
            _report(3, "TPV", 3, "2024-03-01t12:00:03Z", 1, A)]
    reasons = {r.seq: r.reason for r in drop_reasons(spark.createDataFrame(rows, FIX_REPORTS)).collect()}
    assert reasons == {1: "time", 2: "time", 3: "time"}


def test_null_trip_id_is_one_group_per_device(spark):
    rows = [_report(1, "TPV", 3, "valid", 1, A, trip_id=None), _report(2, "TPV", 3, "valid", 1, A, trip_id=None),
            _report(3, "TPV", 3, "valid", 1, A, trip_id=5)]
    kept = [(r.seq, r.trip_id) for r in clean_reports(spark.createDataFrame(rows, FIX_REPORTS)).orderBy("seq").collect()]
    assert kept == [(1, None), (3, 5)]


def test_every_report_is_kept_or_explained(spark, sf001):
    reports = read_table(spark, sf001, "fix_reports")
    kept = clean_reports(reports).select("user_id", "seq")
    dropped = drop_reasons(reports).select("user_id", "seq")
    distinct = reports.select("user_id", "seq").distinct()
    assert kept.join(dropped, ["user_id", "seq"]).count() == 0
    assert kept.unionByName(dropped).exceptAll(distinct).count() == 0
    assert distinct.exceptAll(kept.unionByName(dropped)).count() == 0


@pytest.mark.parametrize("width", [3, 64])
def test_seq_buckets_do_not_change_results(spark, sf001, width):
    reports = read_table(spark, sf001, "fix_reports")
    for keys_fn in (clean_reports, clean_reports_by_device):
        wide = keys_fn(reports)
        narrow = keys_fn(reports, bucket_width=width)
        assert wide.exceptAll(narrow).count() == 0 and narrow.exceptAll(wide).count() == 0


def test_input_partitioning_does_not_change_results(spark, sf001):
    reports = read_table(spark, sf001, "fix_reports")
    shuffled = reports.repartition(7, F.rand(seed=3))
    a, b = clean_reports(reports), clean_reports(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cleaning_is_idempotent_on_its_output(spark, sf001):
    once = clean_reports(read_table(spark, sf001, "fix_reports"))
    as_reports = once.select(
        "user_id", "seq", "trip_id", F.timestamp_seconds("timestamp").alias("received_at"), "online",
        F.lit("TPV").alias("report_class"), F.lit(3).cast("long").alias("mode"),
        F.date_format(F.timestamp_seconds("timestamp"), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("fix_time"),
        "lat", "lon", F.col("altitude").alias("alt"), "speed")
    twice = clean_reports(as_reports)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_chain_of_single_steps_equals_clean_reports(spark, sf001):
    from roadtrace.operators import cleaning as c

    reports = read_table(spark, sf001, "fix_reports").dropDuplicates(["user_id", "seq"])
    chained = (reports.transform(c.keep_position_reports).transform(c.parse_fix_time).transform(c.require_fix)
               .transform(c.drop_stale).transform(c.fill_and_drop_empty)
               .transform(c.drop_repeated_positions).transform(c.to_points))
    expected = clean_reports(reports)
    assert_same_rows(spark_frame(chained), spark_frame(expected))
