"""Streams equal their batch queries across micro-batches and a restart from the checkpoint."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pyspark.sql.types import LongType, StructField, StructType

from roadtrace.operators.cleaning import clean_reports, clean_reports_by_device
from roadtrace.operators.trips import top_speed_by_day, trip_lines
from roadtrace.plans import streams, tracks
from roadtrace.schemas import FIX_REPORTS, MESSAGES, SPOOL_RECORDS, TRIPS
from roadtrace.sources.tables import read_table
from roadtrace.sources.wire import decode_points
from roadtrace.streaming import ingest, runner
from tests.frames import assert_same_rows, spark_frame


def _land(df, folder, parts, order, first, last):
    """Write parts ``first..last`` of ``df`` (range-split on ``order``) as files arriving one after another."""
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(*order)))
    for part in range(first, last + 1):
        (ranked.where(F.col("__part") == part).drop("__part").coalesce(1)
         .write.mode("append").parquet(os.path.join(folder, "landing")))


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def run_root(tmp_path):
    return str(tmp_path)


def test_stream_clean_reports_equals_batch(spark, sf001, run_root):
    reports = read_table(spark, sf001, "fix_reports")
    folders = streams.StreamFolders(os.path.join(run_root, "run"))
    _land(reports, run_root, 4, ["received_at", "user_id", "seq"], 1, 2)
    streams.stream_clean_reports_run(spark, os.path.join(run_root, "landing"), folders, max_files_per_trigger=1)
    _land(reports, run_root, 4, ["received_at", "user_id", "seq"], 3, 4)
    got = streams.stream_clean_reports_run(spark, os.path.join(run_root, "landing"), folders,
                                           max_files_per_trigger=1)
    expected = clean_reports(reports)
    _same(got.select(*expected.columns), expected)


def test_stream_assign_trips_equals_batch(spark, sf001, run_root):
    reports = read_table(spark, sf001, "fix_reports")
    folders = streams.StreamFolders(os.path.join(run_root, "run"))
    _land(reports, run_root, 3, ["received_at", "user_id", "seq"], 1, 1)
    streams.stream_assign_trips_run(spark, os.path.join(run_root, "landing"), folders, max_files_per_trigger=1)
    _land(reports, run_root, 3, ["received_at", "user_id", "seq"], 2, 3)
    got = streams.stream_assign_trips_run(spark, os.path.join(run_root, "landing"), folders,
                                          max_files_per_trigger=1)
    expected = tracks.assign_trips_job(spark, sf001)
    _same(got, expected)


@pytest.mark.parametrize("view", ["trip_lines", "top_speed"])
def test_stream_views_equal_batch(spark, sf001, run_root, view):
    trips = read_table(spark, sf001, "trips").withColumn("__r", F.rand(seed=11))
    folders = streams.StreamFolders(os.path.join(run_root, "run"))
    run = streams.stream_trip_lines_run if view == "trip_lines" else streams.stream_top_speed_by_day_run
    _land(trips, run_root, 3, ["__r"], 1, 2)
    landing = os.path.join(run_root, "landing")
    run(spark, landing, folders, max_files_per_trigger=1)
    _land(trips, run_root, 3, ["__r"], 3, 3)
    got = run(spark, landing, folders, max_files_per_trigger=1)
    base = trips.drop("__r")
    expected = trip_lines(base) if view == "trip_lines" else top_speed_by_day(base)
    # Means are sums in another order: compare with a relative tolerance.
    assert_same_rows(spark_frame(got.select(*expected.columns)), spark_frame(expected), rel=1e-12)


def test_drain_sends_each_spool_row_once(spark, sf001, run_root):
    spool = read_table(spark, sf001, "spool_records")
    folders = streams.StreamFolders(os.path.join(run_root, "run"))
    landing = os.path.join(run_root, "landing")
    _land(spool, run_root, 2, ["spooled_at", "user_id", "spool_seq"], 1, 1)
    streams.drain_spool_to_queue_run(spark, landing, folders)
    _land(spool, run_root, 2, ["spooled_at", "user_id", "spool_seq"], 2, 2)
    sent = streams.drain_spool_to_queue_run(spark, landing, folders)
    again = streams.drain_spool_to_queue_run(spark, landing, folders)
    expected = spool.select("user_id", "spool_seq", F.col("user_id").cast("string").alias("key"),
                            F.col("payload").alias("value"))
    _same(sent, expected)
    assert again.count() == sent.count()


def test_ingest_loads_each_accepted_message_once(spark, sf001, run_root):
    messages = read_table(spark, sf001, "messages")
    folders = streams.StreamFolders(os.path.join(run_root, "run"))
    landing = os.path.join(run_root, "landing")
    _land(messages, run_root, 3, ["timestamp", "partition", "offset"], 1, 2)
    streams.ingest_queue_to_trips_run(spark, landing, folders, max_files_per_trigger=1, console=True)
    _land(messages, run_root, 3, ["timestamp", "partition", "offset"], 3, 3)
    rows = streams.ingest_queue_to_trips_run(spark, landing, folders, max_files_per_trigger=1)
    accepted = decode_points(messages).where(F.col("timestamp").between(-62135596800, 253402300799))
    assert rows.count() == accepted.count()
    assert rows.select("id").distinct().count() == rows.count()
    position = {name: F.round(F.expr(f"cast(cast({name} as string) as decimal(38,20))"), 8).cast("decimal(11,8)").alias(name) for name in ("lat", "lon")}
    got = rows.select("tripId", "userId", "lat", "lon", "altitude", "speed", F.unix_seconds("ts").alias("timestamp"))
    want = accepted.select("tripId", "userId", *position.values(), "altitude", "speed", "timestamp")
    _same(got, want)
    rejects = spark.read.parquet(*runner.recorded_batches(spark, folders.side_output).values())
    assert rejects.count() + rows.count() == messages.count()


def test_rows_however_late_count(spark, run_root):
    """A backlog older than everything seen so far, with copies, arrives after a restart."""
    rows = [(7, seq, 7, "TPV", 3, "2024-03-01T00:00:00Z", 45.0 + (seq // 3) * 1e-4, 9.0) for seq in range(1, 3001)]
    columns = "user_id bigint, seq bigint, trip_id bigint, report_class string, mode bigint, fix_time string, lat double, lon double"
    reports = spark.createDataFrame(rows, columns).select(
        *[(F.col(f.name) if f.name in columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in FIX_REPORTS.fields])
    landing = os.path.join(run_root, "landing")
    newer, older = reports.where("seq > 1500"), reports.where("seq <= 1500")
    clean, trips = (streams.StreamFolders(os.path.join(run_root, name)) for name in ("clean", "trips"))
    newer.write.parquet(landing)
    streams.stream_clean_reports_run(spark, landing, clean)
    streams.stream_assign_trips_run(spark, landing, trips)
    older.unionByName(newer.limit(50)).write.mode("append").parquet(landing)
    got = streams.stream_clean_reports_run(spark, landing, clean)
    expected = clean_reports(reports)
    assert expected.count() == 1001
    _same(got.select(*expected.columns), expected)
    split = tracks.assign_trips_to_points(clean_reports_by_device(reports))
    _same(streams.stream_assign_trips_run(spark, landing, trips), split)


def test_only_recorded_attempts_count(spark, run_root):
    """A crash between the data write and the record leaves rows that nobody reads."""
    schema = StructType([StructField("n", LongType())])
    base = os.path.join(run_root, "sink")
    assert runner.read_batches(spark, base, schema).count() == 0
    spark.range(10).withColumnRenamed("id", "n").write.parquet(os.path.join(base, "batch=0", "cut-off"))
    runner.write_batch(spark.range(10).withColumnRenamed("id", "n"), base, 0)
    runner.write_batch(spark.range(10).withColumnRenamed("id", "n"), base, 0)
    runner.write_batch(spark.range(5).withColumnRenamed("id", "n"), base, 1)
    assert runner.read_batches(spark, base, schema).count() == 15
    assert runner.read_latest_batch(spark, base, schema).count() == 5


def test_ingest_replayed_before_its_record(spark, sf0001, run_root, monkeypatch):
    landing = os.path.join(run_root, "landing")
    read_table(spark, sf0001, "messages").write.parquet(landing)
    folders = streams.StreamFolders(os.path.join(run_root, "run"))
    record, failures = runner.record_batch, []

    def fail_once(session, base, batch_id, attempt):
        if base == folders.output and not failures:
            failures.append(attempt)
            raise RuntimeError("stopped before the record")
        record(session, base, batch_id, attempt)

    monkeypatch.setattr(runner, "record_batch", fail_once)
    messages = runner.file_stream(spark, landing, MESSAGES)
    ingest.ingest_messages(messages, folders.output, folders.side_output, folders.checkpoint, restart_delay_s=0.1)
    rows = runner.read_batches(spark, folders.output, TRIPS)
    assert failures and rows.count() == rows.select("id").distinct().count()
    rejects = spark.read.parquet(*runner.recorded_batches(spark, folders.side_output).values())
    assert rows.count() + rejects.count() == spark.read.parquet(landing).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def test_each_message_is_read_and_decoded_once(spark, sf0001, run_root):
    landing, read = os.path.join(run_root, "landing"), spark.sparkContext.accumulator(0)
    read_table(spark, sf0001, "messages").write.parquet(landing)

    def count(value):
        read.add(1)
        return value

    messages = runner.file_stream(spark, landing, MESSAGES).withColumn("value", F.udf(count, "binary")("value"))
    folders = streams.StreamFolders(os.path.join(run_root, "run"))
    ingest.ingest_messages(messages, folders.output, folders.side_output, folders.checkpoint, console=True)
    assert read.value == spark.read.parquet(landing).count() > 0


def test_batches_of_many_years_have_room(spark):
    first = ingest.batch_row_ids(spark.range(3), 2**30 - 1).agg(F.min("id")).first()[0]
    assert first == ((2**30 - 1) << 33) + 1


def test_continuous_ingest_runs_until_stopped(spark, sf0001, run_root):
    landing = os.path.join(run_root, "landing")
    read_table(spark, sf0001, "messages").write.parquet(landing)
    folders, seen = streams.StreamFolders(os.path.join(run_root, "run")), []

    def started(query):
        seen.append(query)
        query.processAllAvailable()
        query.stop()

    ingest.ingest_messages(runner.file_stream(spark, landing, MESSAGES), folders.output, folders.side_output,
                           folders.checkpoint, continuous=True, started=started, restart_delay_s=0.1)
    assert len(seen) == 1 and runner.read_batches(spark, folders.output, TRIPS).count() > 0


def test_empty_spool_sends_nothing(spark, run_root):
    spool = os.path.join(run_root, "spool")
    spark.createDataFrame([], SPOOL_RECORDS).write.parquet(spool)
    assert streams.drain_spool_to_queue_run(spark, spool, streams.StreamFolders(os.path.join(run_root, "run"))).count() == 0


def test_capture_feeds_the_drain_and_can_run_again(spark, sf0001, run_root):
    spool, queue = os.path.join(run_root, "spool"), os.path.join(run_root, "queue")
    captured = tracks.capture_reports_to_queue(spark, sf0001, spool, queue)
    count = captured.count()
    assert captured.select("user_id", "seq").distinct().count() == count > 0
    spooled = spark.read.parquet(spool).count()
    assert 0 < spooled <= count
    folders = streams.StreamFolders(os.path.join(run_root, "drain"))
    sent = streams.drain_spool_to_queue_run(spark, spool, folders)
    assert sent.count() == spooled
    _same(sent.select("user_id", F.col("spool_seq").alias("seq"), "key", "value"),
          captured.select("user_id", "seq", "key", "value").join(sent.select("user_id", F.col("spool_seq").alias("seq")), ["user_id", "seq"],
                                                                 "left_semi").select("user_id", "seq", "key", "value"))
    assert tracks.capture_reports_to_queue(spark, sf0001, spool, queue).count() == count
    assert streams.drain_spool_to_queue_run(spark, spool, folders).count() == spooled


def test_whole_delivery_stores_each_point_once(spark, sf0001, run_root):
    points = clean_reports_by_device(read_table(spark, sf0001, "fix_reports"))
    first = streams.deliver_reports_run(spark, sf0001, run_root)
    again = streams.deliver_reports_run(spark, sf0001, run_root)
    assert first.count() == points.count() == again.count()
    got = again.select("userId", F.unix_seconds("ts").alias("timestamp"), "lat", "lon", "speed")
    want = points.select(F.col("user_id").alias("userId"), "timestamp", F.col("lat").cast("decimal(11,8)"),
                         F.col("lon").cast("decimal(11,8)"), "speed")
    _same(got, want)


def test_live_positions_in_any_order(spark, sf001, run_root):
    messages = read_table(spark, sf001, "messages").withColumn("__r", F.rand(seed=4))
    folders = streams.StreamFolders(os.path.join(run_root, "run"))
    landing = os.path.join(run_root, "landing")
    _land(messages, run_root, 3, ["__r"], 1, 2)
    streams.live_positions_run(spark, landing, folders, max_files_per_trigger=1)
    _land(messages, run_root, 3, ["__r"], 3, 3)
    got = {r.userId: r for r in streams.live_positions_run(spark, landing, folders, max_files_per_trigger=1).collect()}
    latest = {}
    joined = decode_points(messages.withColumnRenamed("timestamp", "arrived"), ("topic", "partition", "offset", "arrived"))
    for r in joined.collect():
        if r.lat and r.lon and -62135596800 <= r.timestamp <= 253402300799:
            rank = (r.timestamp, r.arrived, r.topic, r.partition, r.offset)
            latest[r.userId] = max(latest.get(r.userId, (rank, r)), (rank, r), key=lambda x: x[0])
    assert got.keys() == latest.keys()
    assert all((got[u].tripId, got[u].lat, got[u].lon, got[u].speed) == (r.tripId, r.lat, r.lon, r.speed) for u, (_, r) in latest.items())


def test_late_backlog_corrects_what_was_captured(spark, sf001, run_root):
    """A third of each device's reports arrives after the first run, and a third run finds nothing new."""
    reports = read_table(spark, sf001, "fix_reports")
    late = F.pmod(F.xxhash64("user_id", F.shiftright("seq", 6)), F.lit(3)) == 0
    folder, queue = os.path.join(run_root, "in"), os.path.join(run_root, "queue")
    reports.where(~late).write.parquet(f"{folder}/fix_reports.parquet")
    first = tracks.capture_reports_to_queue(spark, folder, os.path.join(run_root, "spool"), queue)
    assert first.count() > 0
    reports.where(late).write.mode("append").parquet(f"{folder}/fix_reports.parquet")
    got = tracks.capture_reports_to_queue(spark, folder, os.path.join(run_root, "spool"), queue)
    _same(got.select("user_id", "seq", "trip_no", "trip_id"), tracks.assign_trips_job(spark, sf001))
    runs = spark.read.parquet(queue).groupBy("run").count().count()
    tracks.capture_reports_to_queue(spark, folder, os.path.join(run_root, "spool"), queue)
    assert spark.read.parquet(queue).groupBy("run").count().count() == runs == 2


def test_live_trips_in_any_order(spark, sf001, run_root):
    reports = read_table(spark, sf001, "fix_reports").withColumn("__r", F.rand(seed=6))
    folders, landing = streams.StreamFolders(os.path.join(run_root, "run")), os.path.join(run_root, "landing")
    _land(reports, run_root, 3, ["__r"], 1, 2)
    streams.live_trips_run(spark, landing, folders)
    _land(reports, run_root, 3, ["__r"], 3, 3)
    got = {r.user_id: r for r in streams.live_trips_run(spark, landing, folders).collect()}
    points = tracks.split_trips(tracks.clean_device_points(spark, sf001)).toPandas().sort_values(["user_id", "seq"])
    moving = {(r.user_id, r.seq): r.moving for r in tracks.rolling_movement_job(spark, sf001).collect()}
    assert len(got) == points["user_id"].nunique() > 5
    for user, own in points.groupby("user_id"):
        last, row = own.iloc[-1], got[user]
        trip = own[own["trip_no"] == last["trip_no"]]
        assert (row.trip_no, row.points, row.lat, row.lon) == (last["trip_no"], len(trip), last["lat"], last["lon"])
        assert (row.started_at.timestamp(), row.ts.timestamp()) == (trip["timestamp"].iloc[0], last["timestamp"])
        assert abs(row.distance_m - trip["step_m"].iloc[1:].sum()) <= 1e-6 * max(row.distance_m, 1)
        assert row.moving == moving[user, last["seq"]]
