"""Device-track jobs: rolling movement, standstill checks, trips, parkings, and the client capture flow.

A result is written as a table only where two later steps read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtrace.operators import movement
from roadtrace.operators.cleaning import clean_reports_by_device
from roadtrace.operators.delivery import batch_points, spool_append
from roadtrace.schemas import CAPTURED_POINTS, FIX_REPORTS, PUBLISHED_POINTS, SPOOL_RECORDS
from roadtrace.session import work_folder, written_copy
from roadtrace.sources.tables import read_if_present, read_table
from roadtrace.sources.wire import points_to_messages
from roadtrace.streaming import trip_tree
from roadtrace.streaming.runner import file_stream, table_glob


def clean_device_points(spark: SparkSession, folder: str) -> DataFrame:
    """The clean points of every device, written once because numbering reads them twice."""
    return written_copy(clean_reports_by_device(read_table(spark, folder, "fix_reports")), "clean-points")


def points_movement(points: DataFrame, n: int = movement.STANDSTILL_POINTS) -> DataFrame:
    """Written clean points, numbered, with the rolling mean step."""
    return movement.rolling_movement(movement.number_points(points), n=n)


def mark_checks(points: DataFrame, n: int = movement.STANDSTILL_POINTS) -> DataFrame:
    """Written clean points with the client's standstill checks."""
    return movement.mark_standstill_checks(written_copy(points_movement(points, n), "movement"), n=n)


def split_trips(points: DataFrame) -> DataFrame:
    """Written clean points split into trips at still standstill checks, with their point columns."""
    return movement.assign_trips(written_copy(mark_checks(points), "checks"))


def assign_trips_to_points(points: DataFrame) -> DataFrame:
    """The trip of every clean point, from points that need not be written yet."""
    return split_trips(written_copy(points, "clean-points")).select("user_id", "seq", "trip_no", "trip_id")


def rolling_movement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per clean point of a device: the mean step over its latest 300 points."""
    return points_movement(clean_device_points(spark, folder)).select("user_id", "seq", "point_no", "mean_step_m", "moving")


def standstill_checks_job(spark: SparkSession, folder: str) -> DataFrame:
    """The standstill checks a vehicle client makes (300 points, 0.1 m)."""
    return movement.standstill_checks(mark_checks(clean_device_points(spark, folder)))


def assign_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's clean points split into trips at still standstill checks."""
    return split_trips(clean_device_points(spark, folder)).select("user_id", "seq", "trip_no", "trip_id")


def device_daily_distance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet mileage: driven metres and clean points per device and UTC day."""
    return movement.device_daily_distance(points_movement(clean_device_points(spark, folder)))


def derived_trip_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per trip found by the standstill split: points, time span, driven metres, mean speed."""
    return movement.derived_trip_summary(split_trips(clean_device_points(spark, folder)))


def parking_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where, from when and until when each vehicle stood still."""
    return movement.parkings(written_copy(points_movement(clean_device_points(spark, folder)), "movement"))


def captured_points(spark: SparkSession, folder: str, progress: str) -> DataFrame:
    """Every clean point with its trip and its queue message.

    ``progress`` names the folder that keeps what earlier runs found.  A run
    reads only report files that are new there, and cleans only the stretches
    of a device's track that they touch.
    """
    trip_tree.track_trips(file_stream(spark, table_glob(folder, "fix_reports"), FIX_REPORTS), progress)
    return points_to_messages(trip_tree.tracked_points(spark, progress)).select(CAPTURED_POINTS.fieldNames())


def newest_messages(published: DataFrame) -> DataFrame:
    """The message that counts for each point: the one of the latest run that published it.

    Its text follows from the point, so only the point is moved.
    """
    rest = [name for name in CAPTURED_POINTS.fieldNames() if name not in ("user_id", "seq", "key", "value")]
    newest = published.groupBy("user_id", "seq").agg(F.max_by(F.struct(*rest, "withdrawn"), "run").alias("newest"))
    points = newest.where("NOT newest.withdrawn").select("user_id", "seq", *[f"newest.{name}" for name in rest])
    return points_to_messages(points).select(CAPTURED_POINTS.fieldNames())


def capture_reports_to_queue(spark: SparkSession, folder: str, spool_output: str | None = None,
                             queue_output: str | None = None) -> DataFrame:
    """The client flow for a whole fleet.

    Clean reports per device, split tracks into trips at still standstill
    checks, publish one keyed JSON message per point to the queue folder, and
    append complete upload batches of 11 points to the spool.  A further run
    publishes what is new and what late reports have changed: points of another
    trip once more, and points that turn out to repeat the one before as
    withdrawn.  Returns the message that counts for each point.
    """
    queue = queue_output or work_folder(spark, "queue")
    spool = spool_output or work_folder(spark, "spool")
    points = captured_points(spark, folder, f"{queue}/_progress")
    published = read_if_present(spark, queue, PUBLISHED_POINTS)
    run = (published.agg(F.max("run")).first()[0] or 0) + 1
    known = newest_messages(published)
    changed = points.join(known, ["user_id", "seq", "trip_no"], "left_anti").withColumn("withdrawn", F.lit(False))
    gone = known.join(points, ["user_id", "seq"], "left_anti").withColumn("withdrawn", F.lit(True))
    changed.unionByName(gone).withColumn("run", F.lit(run).cast("bigint")).write.mode("append").parquet(queue)
    messages = newest_messages(spark.read.schema(PUBLISHED_POINTS).parquet(queue))
    batched = batch_points(messages, keys=("user_id", "trip_id")).where("complete")
    append_to_spool(batched, spool)
    return messages


def append_to_spool(messages: DataFrame, spool: str) -> None:
    """Append captured points to the spool, except those that it holds already."""
    held = read_if_present(messages.sparkSession, spool, SPOOL_RECORDS)
    rows = messages.select("user_id", F.col("seq").alias("spool_seq"), F.current_timestamp().alias("spooled_at"),
                           F.col("value").alias("payload"))
    spool_append(rows.join(held, ["user_id", "spool_seq"], "left_anti"), spool)
